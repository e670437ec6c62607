"""Parse formatted conversations and compute digests for reconciliation with the source data."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelwright.llm.chat_format import ChatTemplate

_DIGEST_COLUMNS = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)
_ROWS_PER_BATCH = 10_000


def audit_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one audit row per `format_chats` conversation, using only its text and loss spans.

    `turns_sha256` hashes the role, a newline, the text and a newline for each of the `n_turns`.
    `loss_chars` and `loss_sha256` cover the unescaped texts selected by the loss mask, concatenated
    without a separator. `formatted_chars` counts the code points in the formatted output.

    SHA-256 must be computed sequentially, so the parts of a long conversation are streamed through
    one task in order. Single-part conversations aren't shuffled.
    """
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    loss_text = F.array_join(
        template.masked_texts(F.col("text"), F.col("loss_spans")), ""
    )

    def parse_parts(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"turns": template.parse(F.col("text")), "loss": loss_text}
        ).select(
            "conv_id",
            "start",
            F.size("turns").alias("n_turns"),
            F.length("loss").alias("loss_chars"),
            F.length("text").alias("formatted_chars"),
            F.array_join(lines, "").cast("binary").alias("turns"),
            F.col("loss").cast("binary"),
        )

    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_DIGEST_COLUMNS)]
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            _digest_conversation(*group)
            for group in groupby(parts, lambda p: p["conv_id"])
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    is_single_part = F.col("end") - F.col("start") == F.col("total_bytes")
    multipart_df = parse_parts(formatted.where(~is_single_part)).repartition("conv_id")
    multipart_digests = multipart_df.sortWithinPartitions(
        "conv_id", "start"
    ).mapInArrow(compute_digests, schema)
    return (
        parse_parts(formatted.where(is_single_part))
        .mapInArrow(compute_digests, schema)
        .union(multipart_digests)
    )


def _digest_conversation(conv_id: object, parts: Iterable[dict]) -> dict:
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    hashers = {name: hashlib.sha256() for name in ("turns", "loss")}
    for part in parts:
        for name in totals:
            totals[name] += part[name]
        for name, hasher in hashers.items():
            hasher.update(part[name])
    digests = {f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()}
    return {"conv_id": conv_id, **totals, **digests}
