"""Bloom filter join for very large tables in which few rows have a match."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.operators.skew import fits_broadcast, salted_join
from panelwright.sources.workspace import materialise

MAX_FILTER_WORDS = 2**20

_BITS_PER_KEY = 4
_MOST_KEYS_PER_WORD = 16


def sparse_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left or left_anti equi-join, shuffling only the `rows` that may have a match.

    `table` should be materialised so that its size is known. If it is too large to broadcast, a
    Bloom filter of its join keys is broadcast instead, as a table of at most `MAX_FILTER_WORDS`
    64-bit words. If it has too many keys even for the filter, `rows` is joined without
    prefiltering. Hot keys are salted in both cases.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    row_count = table.count()
    if row_count > MAX_FILTER_WORDS * _MOST_KEYS_PER_WORD:
        return salted_join(rows, table, keys, how)

    # One word per key, up to MAX_FILTER_WORDS, gives a false positive rate of about 1 in 3,000.
    word_index, mask = _bloom_filter_bits(min(max(row_count, 1), MAX_FILTER_WORDS))
    key_hash = F.xxhash64(*keys).alias("_hash")
    bloom_df = (
        table.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    probed_df = rows.select("*", key_hash).join(
        F.broadcast(bloom_df), word_index == F.col("_word"), "left"
    )
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates_df = probed_df.filter(might_match).select(*rows.columns)
    if how == "inner":
        return salted_join(materialise(candidates_df, "likely-rows"), table, keys)
    unmatched_df = probed_df.filter(~might_match).select(*rows.columns)
    return salted_join(candidates_df, table, keys, how).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _bloom_filter_bits(n_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for the `_hash` column."""
    one = F.lit(1).cast("bigint")
    positions = [
        F.shiftright("_hash", 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bits = [F.call_function("shiftleft", one, position) for position in positions]
    return F.shiftrightunsigned("_hash", 32) % n_words, reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )
