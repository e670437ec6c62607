"""Near-duplicate detection by 64-bit SimHash, with a range join on per-segment bit counts.

Each fingerprint is split into segments, whose popcounts are its coordinates on an integer grid.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints. Each point is replicated to the grid
cells within half the maximum distance, so any two points within range share a cell, where their
exact distance is checked. Fingerprints are deduplicated first, so exact duplicates can't cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.llm.columns import AliasedTable, text_digest
from panelwright.llm.components import connected_components
from panelwright.llm.sparse_join import sparse_join
from panelwright.operators.skew import skew_aware_join
from panelwright.sources.workspace import materialise

BITS = 64
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Texts match if their fingerprints differ in at most `max_distance` bits.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Each shingle of `shingle_words`
    words, or all the words of a shorter text, is joined with spaces and hashed with XXH64. A
    fingerprint bit is set if it is set in more than half of the hashes. A text with no words has
    fingerprint 0.

    `segments` affects only performance. More segments mean fewer false-positive candidates, but a
    fingerprint is replicated to up to (2 * segments + 1) ** ceil(max_distance / 2) cells. With 32
    segments, two unrelated fingerprints share a cell with a probability of about 1 in 10 billion.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 32

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ValueError("shingles need a word, and a distance can't be negative")
        if self.segments not in (2, 4, 8, 16, 32):
            raise ValueError("the number of segments must be 2, 4, 8, 16 or 32")


def group_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (bigint) and `component_id` for each input row.

    `component_id` is the minimum id in the row's connected component, and is null only if all ids
    in the component are null. Null and empty texts have fingerprint 0 and match like any other.
    Rows with the same id but different texts are handled independently. Other columns are ignored.
    """
    source = AliasedTable(docs)
    fingerprint_col = fingerprint(source.text(text), simhash.shingle_words).alias(
        "fingerprint"
    )
    fingerprints_df = source.rows.select(
        source[doc_id].alias("doc_id"), fingerprint_col
    )
    grouped_df = _with_component_min(
        materialise(fingerprints_df, "prints"), "doc_id", simhash
    )
    return grouped_df.select(
        "doc_id", "fingerprint", F.col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group: the one with the minimum id.

    Null ids sort last. Ties are broken by the lowest text digest, then by the row's JSON encoding.
    """
    source = AliasedTable(docs)
    key = F.struct(
        source[doc_id].isNull().alias("nameless"),
        source[doc_id].alias("doc_id"),
        text_digest(source.text(text)).alias("digest"),
    )
    keyed_df = source.rows.withColumn("key", key)
    fingerprint_col = fingerprint(source.text(text), simhash.shingle_words).alias(
        "fingerprint"
    )
    fingerprints_df = materialise(keyed_df.select("key", fingerprint_col), "prints")

    # A key is a duplicate if it isn't its component's minimum, or if several rows share it.
    key_counts_df = (
        _with_component_min(fingerprints_df, "key", simhash)
        .groupBy("key", "least")
        .count()
    )
    is_canonical = (F.col("key") == F.col("least")).alias("won")
    duplicates_df = materialise(
        key_counts_df.filter(~is_canonical | (F.col("count") > 1)).select(
            "key", is_canonical
        ),
        "duplicates",
    )
    unique_df = source.restore(
        sparse_join(keyed_df, duplicates_df, ["key"], "left_anti")
    )
    if duplicates_df.filter("won").isEmpty():
        return unique_df
    row_struct = F.struct(*source.columns)
    deduplicated_df = (
        sparse_join(keyed_df, duplicates_df.filter("won"), ["key"])
        .groupBy("key")
        .agg(F.min_by(row_struct, F.to_json(row_struct)).alias("row"))
    )
    return unique_df.union(source.restore(deduplicated_df.select("row.*")))


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the fingerprint defined by `SimHash`. `text` must not be null."""

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def assign_grid_cells(fingerprints_df: DataFrame, simhash: SimHash) -> DataFrame:
    """Pair each distinct `fingerprint` with its grid cells, partitioned and sorted by `cell`."""
    cells_df = _explode_grid_cells(fingerprints_df, simhash)
    return cells_df.repartition("cell").sortWithinPartitions("cell", "fingerprint")


def verified_links(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the (left, right) candidate pairs whose Hamming distance is at most `max_distance`.

    `batches` is one partition of the output of `assign_grid_cells`.
    """
    cells = fingerprints = np.zeros(0, np.int64)
    for batch in batches:
        # Carry over the previous batch's last cell, which may continue in this batch.
        carryover = np.flatnonzero(cells == cells[-1:])
        cells = np.concatenate([cells[carryover], batch["cell"].to_numpy()])
        fingerprints = np.concatenate(
            [fingerprints[carryover], batch["fingerprint"].to_numpy()]
        )
        indices = np.arange(len(carryover), len(cells))
        lag = 1
        while len(indices := indices[indices >= lag]):
            indices = indices[cells[indices] == cells[indices - lag]]
            left = fingerprints[indices - lag]
            right = fingerprints[indices]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            if is_match.any():
                yield pa.record_batch(
                    {"left": left[is_match], "right": right[is_match]}
                )
            lag += 1


def _with_component_min(
    fingerprints_df: DataFrame, col_name: str, simhash: SimHash
) -> DataFrame:
    """Add `least`, the minimum of `col_name` over each row's connected component."""
    nodes_df = materialise(
        fingerprints_df.groupBy("fingerprint").agg(F.min(col_name).alias("least")),
        "points",
    )
    cells_df = assign_grid_cells(nodes_df.select("fingerprint"), simhash)
    components_df = connected_components(
        cells_df, partial(verified_links, simhash.max_distance)
    )
    members_df = components_df.withColumnRenamed("node", "fingerprint")
    groups = members_df.join(nodes_df, "fingerprint").groupBy("component")
    component_min_df = groups.agg(F.min("least").alias("least_linked"))
    linked_df = skew_aware_join(
        members_df, materialise(component_min_df, "component-ids"), "component"
    )
    min_value = F.coalesce("least_linked", "least").alias("least")
    node_min_df = nodes_df.join(linked_df, "fingerprint", "left").select(
        "fingerprint", min_value
    )
    return skew_aware_join(
        fingerprints_df, materialise(node_min_df, "point-ids"), "fingerprint"
    )


def _explode_grid_cells(fingerprints_df: DataFrame, simhash: SimHash) -> DataFrame:
    """Explode each fingerprint into one row per `cell` in its grid neighbourhood.

    A cell id encodes its coordinates, one digit per segment.
    """
    width = BITS // simhash.segments
    base = width + 1
    strides = [base**axis for axis in range(simhash.segments)]
    popcounts = [
        F.bit_count(
            F.shiftrightunsigned("fingerprint", width * axis).bitwiseAND(2**width - 1)
        )
        for axis in range(simhash.segments)
    ]
    start_cell = sum(
        count.cast("bigint") * stride
        for count, stride in zip(popcounts, strides, strict=True)
    )
    cells_df = fingerprints_df.select("fingerprint", start_cell.alias("cell"))

    offsets = F.array(
        *[
            F.lit(offset).cast("bigint")
            for offset in (0, *strides, *(-s for s in strides))
        ]
    )
    next_coord = F.expr("div(cell, abs(move))") % base + F.signum("move")
    for step in range(math.ceil(simhash.max_distance / 2)):
        cells_df = (
            cells_df.withColumn("move", F.explode(offsets))
            .filter(
                F.when(F.col("move") == 0, True).otherwise(next_coord.between(0, width))
            )
            .select("fingerprint", (F.col("cell") + F.col("move")).alias("cell"))
        )
        cells_df = cells_df.distinct() if step else cells_df
    return cells_df


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        batch_bytes = hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
        bit_counts += (
            np.unpackbits(batch_bytes).reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
