"""Pack tokenized documents into fixed-length training sequences with little padding.

Documents longer than the context window are split into chunks. A packing plan (`packing_plan`) is
built from the histogram of chunk lengths, and the n-th chunk of each length is assigned to the n-th
slot for that length. Only the histogram is collected, and only the plan is broadcast.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwright.llm.blocks import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    split_text_batches,
)
from panelwright.llm.columns import AliasedTable
from panelwright.llm.packing_plan import Pack, limit_padding, plan_packs
from panelwright.llm.pre_tokens import (
    PreTokenizer,
    TokenizerFile,
    broadcast_tokenizer,
    load_tokenizer,
)
from panelwright.operators.ordered import with_row_number
from panelwright.sources.literals import literal_table
from panelwright.sources.workspace import materialise

ID_TYPE = np.dtype("<u4")
MAX_SIZE_CLASSES = 1024

_PRE_TOKEN_CACHE_SIZE = 500_000


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    window: int,
    end_id: int,
    depth: int = 3,
    max_padding: float = 0.02,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of up to `window` tokens.

    Each document is tokenized with the file at `tokenizer_path` and terminated with `end_id`, so a
    null or empty text yields only that ID. Each token belongs to exactly one chunk. The columns are
    `doc_id`, `start` (token offset in the document), `length`, `ids` (bytes of `ID_TYPE`),
    `doc_tokens`, `sequence_id` and `offset`; the last two start at 0 and leave no gaps. Duplicate
    rows are packed separately, and other columns are ignored. The result doesn't depend on row
    order or partitioning.

    The plan looks for exact fits of up to `depth` chunks. If `window` exceeds `MAX_SIZE_CLASSES`,
    lengths are rounded up into that many buckets. If the padding fraction would exceed
    `max_padding`, chunks from the least-filled sequences are concatenated instead, which splits
    each chunk at most once. Set `max_padding` to 1 to disable this.
    """
    if window < 1 or not 1 <= depth <= 3:
        raise ValueError("the window must be positive and the depth 1, 2 or 3")
    spark = docs.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    # Store and shuffle token IDs as uint16 when they fit.
    fits_uint16 = max(load_tokenizer(tokenizer_bc.value).largest_id(), end_id) < 2**16
    storage_dtype = np.dtype("<u2") if fits_uint16 else ID_TYPE

    source = AliasedTable(docs)
    texts_df = source.rows.select(
        source[doc_id].alias("doc_id"), source.text(text).alias("text")
    )
    schema = (
        f"{texts_df.select('doc_id').schema.toDDL()}, draw bigint, start bigint, length bigint, "
        "ids binary, doc_tokens bigint"
    )
    tokenized_df = texts_df.withColumn("draw", F.xxhash64("doc_id", "text")).mapInArrow(
        partial(_tokenize_and_chunk, tokenizer_bc, window, end_id, storage_dtype),
        schema,
    )
    chunks_df = materialise(
        tokenized_df.withColumn("piece", F.monotonically_increasing_id()), "pieces"
    )
    skipped = F.col("skipped")
    length = F.col("length")
    id_bytes = storage_dtype.itemsize
    ids = F.substring(
        "ids", (skipped * id_bytes + 1).cast("int"), (length * id_bytes).cast("int")
    )
    assigned_df = chunks_df.drop("length").join(
        _assign_sequences(chunks_df, window, depth, max_padding), "piece"
    )
    return assigned_df.select(
        "doc_id",
        (F.col("start") + skipped).alias("start"),
        "length",
        _upcast_ids(ids, storage_dtype).alias("ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def assemble_sequences(chunks_df: DataFrame, *, window: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: `ids` padded to `window`, and `lengths` for attention masks."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    sequences_df = chunks_df.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    padded_ids = F.rpad(ids, window * ID_TYPE.itemsize, padding)
    lengths = F.col("pieces.length").alias("lengths")
    return sequences_df.select("sequence_id", padded_ids.alias("ids"), lengths)


def _assign_sequences(
    chunks_df: DataFrame, window: int, depth: int, max_padding: float
) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`, splitting it at any sequence boundary.

    Each output row covers `length` tokens of chunk `piece`, starting at token offset `skipped`.
    """
    bucket_width = math.ceil(window / MAX_SIZE_CLASSES)
    capacity = window // bucket_width
    size = F.least(F.ceil(F.col("length") / bucket_width), F.lit(capacity))
    sizes_df = chunks_df.select("piece", "draw", "start", "length", size.alias("size"))
    packs = plan_packs(
        dict(sizes_df.groupBy("size").count().collect()), capacity, depth
    )
    plan_df = _build_placement_table(
        chunks_df.sparkSession, *limit_padding(packs, capacity, max_padding), capacity
    )

    slot = F.col("rank") - F.col("first_rank")
    per_stride = F.col("each")
    position = F.col("at")
    slot_offset = F.floor(slot / per_stride) * F.col(
        "stride"
    ) + slot % per_stride * F.col("size")
    ranked_df = with_row_number(
        sizes_df, keys=["size"], order=["draw", "start", "piece"], name="rank"
    )
    positioned_df = (
        ranked_df.join(F.broadcast(plan_df), "size")
        .filter((slot >= 0) & (slot < F.col("pieces")))
        .withColumn("at", F.col("origin") + slot_offset)
    )

    def make_slice(slice_position: Column, start: Column, end: Column) -> Column:
        length = (end - start).alias("length")
        return F.struct(slice_position.alias("at"), start.alias("skipped"), length)

    free_space = capacity - position % capacity
    split_at = F.when(F.col("size") > free_space, free_space * bucket_width).otherwise(
        F.col("length")
    )
    slices = F.array(
        make_slice(position, F.lit(0), split_at),
        make_slice(position + free_space, split_at, F.col("length")),
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy("at")
    return (
        positioned_df.select("piece", F.inline(slices))
        .filter(F.col("length") > 0)
        .withColumn("sequence_id", F.floor(position / capacity))
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
        .drop("at")
    )


def _build_placement_table(
    spark: SparkSession,
    packs: list[Pack],
    unpacked_counts: Mapping[int, int],
    capacity: int,
) -> DataFrame:
    """Build a lookup table from chunk size and rank range to positions across all sequences.

    Starting at `origin`, `each` adjacent chunks are placed every `stride` positions. A plan has at
    most a few packs per size, so the table's row count doesn't depend on the number of chunks.
    """
    rows, next_rank, end = [], Counter(), 0
    for contents, repeats in packs:
        origin, end = end, end + repeats * capacity
        for size, per_stride in contents:
            rows.append(
                (
                    size,
                    next_rank[size],
                    per_stride * repeats,
                    origin,
                    per_stride,
                    capacity,
                )
            )
            next_rank[size] += per_stride * repeats
            origin += per_stride * size
    for size, count in sorted(unpacked_counts.items()):
        rows.append((size, next_rank[size], count, end, 1, size))
        end += count * size
    columns = ("size", "first_rank", "pieces", "origin", "each", "stride")
    return literal_table(spark, rows, ", ".join(f"{name} bigint" for name in columns))


def _tokenize_and_chunk(
    tokenizer_bc: Broadcast[TokenizerFile],
    window: int,
    end_id: int,
    storage_dtype: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = _Encoder(load_tokenizer(tokenizer_bc.value))
    for batch in split_text_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids.astype(storage_dtype), offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        chunk_counts = -(-doc_tokens // window)
        doc_indices = np.repeat(np.arange(batch.num_rows), chunk_counts)
        start = (
            np.arange(len(doc_indices)) - lengths_to_offsets(chunk_counts)[doc_indices]
        ) * window
        length = np.minimum(doc_tokens[doc_indices] - start, window)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "draw": batch["draw"].take(doc_indices),
                "start": start,
                "length": length,
                "ids": to_binary_array(
                    ids, lengths_to_offsets(length) * ids.itemsize
                ).cast(pa.binary()),
                "doc_tokens": doc_tokens[doc_indices],
            }
        )


class _Encoder:
    """Encodes texts as token IDs, using a bounded cache of encoded pre-tokens."""

    def __init__(self, tokenizer: PreTokenizer) -> None:
        self._tokenizer = tokenizer
        self._known = pa.array([], pa.string())
        self._ids = tokenizer.ids(self._known)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts and the offsets that delimit each text."""
        distinct, codes, offsets = self._tokenizer.split(texts)
        cache_indices = (
            pc.index_in(distinct, value_set=self._known).fill_null(-1).to_numpy().copy()
        )
        cache_misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        pre_tokens = pa.concat_arrays([self._known, cache_misses])
        ids = pa.concat_arrays([self._ids, self._tokenizer.ids(cache_misses)])
        # Frequent pre-tokens tend to appear early, so the cache keeps its earliest entries.
        self._known, self._ids = (
            pre_tokens[:_PRE_TOKEN_CACHE_SIZE],
            ids[:_PRE_TOKEN_CACHE_SIZE],
        )
        encoded = ids.take(cache_indices[codes])
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[offsets].astype(
            np.int64
        )


def _upcast_ids(ids: Column, storage_dtype: np.dtype) -> Column:
    @F.arrow_udf("binary")
    def upcast(values: pa.Array) -> pa.Array:
        data, offsets = from_binary_array(values)
        upcast_offsets = offsets // storage_dtype.itemsize * ID_TYPE.itemsize
        return to_binary_array(
            data.view(storage_dtype).astype(ID_TYPE), upcast_offsets
        ).cast(pa.binary())

    return ids if storage_dtype == ID_TYPE else upcast(ids)
