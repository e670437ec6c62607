"""Exact token counts without materialising token ids.

Each distinct pre-token in the corpus is tokenized once. A document's token count is the sum, over
its pre-tokens, of frequency times subword count. The join is split in two to avoid skew: the most
frequent pre-tokens, which would be hot keys, are broadcast, while the long tail is shuffled by
pre-token with its occurrence lists and tokenized after the shuffle.

Frequencies are estimated from a sample of documents, so the full corpus is pre-tokenized only once.
The sample determines whether a pre-token is broadcast or shuffled and never affects the counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.blocks import lengths_to_offsets, split_text_batches
from panelwright.llm.columns import AliasedTable
from panelwright.llm.pre_tokens import (
    PreTokenizedBatch,
    TokenizerFile,
    broadcast_tokenizer,
    load_tokenizer,
)
from panelwright.sources.workspace import materialise

BROADCAST_BYTES = 8 * 2**20
RANKING_DOCUMENTS = 50_000

_ENTRY_BYTES = 8
_MAX_BUFFERED_PRE_TOKENS = 1_000_000
_LEVELS_PER_DOUBLING = 8


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
    ranking_documents: int = RANKING_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each input row.

    `tokenizer` is the path to a `tokenizers` or `sentencepiece` file. No BOS or EOS token is added,
    and special tokens in the text are counted as that library counts them. Null and empty texts
    have zero tokens. Rows with null or duplicate ids are counted separately. Other columns are
    ignored.

    `broadcast_bytes` limits the size of the broadcast vocabulary, which is selected from a sample
    of about `ranking_documents` documents. Neither affects the result.
    """
    spark = docs.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer)
    source = AliasedTable(docs)
    texts_df = source.rows.select(
        source[doc_id].alias("doc_id"), source.text(text).alias("text")
    )

    sample_df = texts_df.sample(
        min(ranking_documents / max(texts_df.count(), 1), 1.0), seed=0
    )
    vocabulary_df = materialise(
        _build_vocabulary(sample_df, tokenizer_bc), "pre-tokens"
    )
    common_df = _select_most_frequent(vocabulary_df, broadcast_bytes).mapInArrow(
        partial(_count_pieces, tokenizer_bc), "pre_token string, pieces int"
    )
    common = spark.sparkContext.broadcast(common_df.toArrow())
    schema = (
        f"{texts_df.select('doc_id').schema.toDDL()}, n_bytes bigint, common_tokens bigint, "
        "rare array<struct<pre_token: string, distances: array<int>>>"
    )
    partial_counts_df = texts_df.mapInArrow(
        partial(_sum_common_tokens, tokenizer_bc, common), schema
    )
    # Materialise to keep the generated row ids stable; they distinguish documents with the same
    # doc_id. Row ids are consecutive within a partition, and therefore within a block.
    indexed_df = materialise(
        partial_counts_df.withColumn("row", F.monotonically_increasing_id()),
        "token-sums",
    )

    rare_counts_df = (
        indexed_df.select("row", F.inline("rare"))
        .repartition("pre_token")
        # Equal pre-tokens only need to be adjacent, and hashes sort faster than strings.
        .sortWithinPartitions(F.xxhash64("pre_token"))
        .mapInArrow(
            partial(_sum_rare_tokens, tokenizer_bc), "row bigint, tokens bigint"
        )
        .groupBy("row")
        .agg(F.sum("tokens").alias("rare_tokens"))
    )
    n_tokens = F.col("common_tokens") + F.coalesce("rare_tokens", F.lit(0))
    counts_df = indexed_df.join(rare_counts_df, "row", "left")
    return counts_df.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"))


def _build_vocabulary(
    texts_df: DataFrame, tokenizer_bc: Broadcast[TokenizerFile]
) -> DataFrame:
    """Return each distinct `pre_token` with its occurrence count, `uses`."""
    return (
        texts_df.select("text")
        .mapInArrow(
            partial(_count_pre_tokens, tokenizer_bc), "pre_token string, uses bigint"
        )
        .groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
    )


def _select_most_frequent(vocabulary_df: DataFrame, budget_bytes: int) -> DataFrame:
    """Select the pre-tokens in the highest log-frequency buckets that fit in `budget_bytes`."""
    bucket = F.floor(F.log2("uses") * _LEVELS_PER_DOUBLING)
    sizes_df = vocabulary_df.groupBy(bucket).agg(
        F.sum(F.octet_length("pre_token") + _ENTRY_BYTES)
    )
    cutoff = -1
    for bucket_id, size in sorted(sizes_df.collect(), reverse=True):
        budget_bytes -= size
        if budget_bytes < 0:
            cutoff = bucket_id
            break
    return vocabulary_df.filter(bucket > cutoff).select("pre_token")


def _count_pre_tokens(
    tokenizer_bc: Broadcast[TokenizerFile], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by("pre_token", use_threads=False)
        return (
            groups.aggregate([("uses", "sum")])
            .rename_columns({"uses_sum": "uses"})
            .to_batches()
        )

    tokenizer = load_tokenizer(tokenizer_bc.value)
    buffer = []
    for block in split_text_batches(batches):
        pre_tokens = tokenizer.split(block["text"])
        buffer.append(
            pa.table(
                {
                    "pre_token": pre_tokens.distinct,
                    "uses": np.bincount(pre_tokens.codes),
                }
            )
        )
        if sum(map(len, buffer)) > _MAX_BUFFERED_PRE_TOKENS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _count_pieces(
    tokenizer_bc: Broadcast[TokenizerFile], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(tokenizer_bc.value)
    for batch in batches:
        yield batch.append_column("pieces", tokenizer.count_pieces(batch["pre_token"]))


def _sum_common_tokens(
    tokenizer_bc: Broadcast[TokenizerFile],
    common: Broadcast[pa.Table],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum each document's token counts for common pre-tokens and list its rare pre-tokens.

    A rare pre-token is listed once per block, on the first row that contains it. Its `distances`
    are the offsets from that row to the row of each occurrence in the block.
    """
    tokenizer = load_tokenizer(tokenizer_bc.value)
    lookup = common.value.combine_chunks()
    for block in split_text_batches(batches):
        distinct, codes, offsets = tokenizer.split(block["text"])
        # Arrow rehashes the value set on every call, so pass the smaller side as the value set.
        matches = pc.index_in(lookup["pre_token"], value_set=distinct)
        common_codes = matches.drop_null().to_numpy()
        piece_counts = np.zeros(len(distinct), np.int32)
        is_rare = np.ones(len(distinct), bool)
        piece_counts[common_codes] = (
            lookup["pieces"].filter(matches.is_valid()).to_numpy()
        )
        is_rare[common_codes] = False
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
                "common_tokens": np.diff(
                    lengths_to_offsets(piece_counts.take(codes))[offsets]
                ),
                "rare": _list_occurrences(
                    PreTokenizedBatch(distinct, codes, offsets), is_rare
                ),
            }
        )


def _list_occurrences(pre_tokens: PreTokenizedBatch, mask: np.ndarray) -> pa.ListArray:
    """List, for each text, the pre-tokens selected by `mask` that first occur in it.

    Each entry includes the row offsets from that text to every occurrence of the pre-token.
    """
    positions = np.flatnonzero(mask.take(pre_tokens.codes))
    bounds = np.searchsorted(positions, pre_tokens.offsets)
    row_indices = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    # Dictionary encoding orders values by first occurrence.
    encoded = pa.array(pre_tokens.codes[positions]).dictionary_encode()
    dict_indices = encoded.indices.to_numpy()
    row_indices = row_indices[np.argsort(dict_indices, kind="stable")]
    counts = np.bincount(dict_indices)
    starts = lengths_to_offsets(counts)
    first_rows = row_indices[starts[:-1]]
    distances = pa.ListArray.from_arrays(
        starts, row_indices - np.repeat(first_rows, counts)
    )
    entries = pa.StructArray.from_arrays(
        [pre_tokens.distinct.take(encoded.dictionary), distances],
        ["pre_token", "distances"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(first_rows, np.arange(len(bounds))), entries
    )


def _sum_rare_tokens(
    tokenizer_bc: Broadcast[TokenizerFile], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize each batch of rare pre-tokens and yield partial token counts per `row`."""
    tokenizer = load_tokenizer(tokenizer_bc.value)
    for batch in batches:
        encoded = batch["pre_token"].dictionary_encode()
        distances = batch["distances"]
        piece_counts = (
            tokenizer.count_pieces(encoded.dictionary).take(encoded.indices).to_numpy()
        )
        frequencies = distances.value_lengths().to_numpy()
        row_ids = (
            np.repeat(batch["row"].to_numpy(), frequencies)
            + distances.flatten().to_numpy()
        )
        unique_row_ids, inverse = np.unique(row_ids, return_inverse=True)
        token_counts = np.bincount(
            inverse, np.repeat(piece_counts, frequencies)
        ).astype(np.int64)
        yield pa.record_batch({"row": unique_row_ids, "tokens": token_counts})
