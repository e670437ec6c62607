"""Render conversations as training text with a loss mask, using vectorised byte operations.

Spark escapes, sorts and groups the turns. Each task then computes the segment lengths and offsets
for a batch in numpy and scatters markers, roles and texts into a single Arrow buffer. This avoids
creating a Python string per turn.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.llm.blocks import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
)
from panelwright.llm.columns import AliasedTable, let
from panelwright.operators.ordered import running_totals
from panelwright.operators.skew import apply_by_group_size

PART_BYTES = 4 * 2**20

_SCATTER_BYTES = 2**20
_BYTES_PER_ROW = 256


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that renders a turn as `turn_start`, role, `role_end`, text and `turn_end`.

    These markers and the `reserved` control strings of other templates are escaped in roles and
    texts by inserting a backslash after the first character, so `</s>` becomes `<\/s>`. Sequences
    that already look escaped get an extra backslash, which keeps escaping reversible.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        controls = self.controls
        forbidden_chars = {"\\", *(control[:1] for control in controls)}
        has_prefix_conflict = any(
            a.startswith(b) for a in controls for b in controls if a != b
        )
        if (
            has_prefix_conflict
            or len({self.turn_start, self.role_end, self.turn_end}) < 3
            or any(
                len(s) < 2 or s[0] == "\\" or forbidden_chars & set(s[1:])
                for s in controls
            )
        ):
            raise ValueError(
                "control strings must differ and have two characters or more, with no backslash "
                "and none of their first characters anywhere else"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        pattern = "|".join(
            rf"{first}(?=\\*+{rest})" for first, rest in self._patterns()
        )
        return F.regexp_replace(text, pattern, r"$0\\")

    def unescape(self, text: Column) -> Column:
        pattern = "|".join(
            rf"(?<={first}\\)(?=\\*+{rest})" for first, rest in self._patterns()
        )
        return F.regexp_replace(text, rf"\\(?:{pattern})", "")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of unescaped (role, text) structs."""
        start, separator, end = map(
            re.escape, (self.turn_start, self.role_end, self.turn_end)
        )
        turn_pattern = F.lit(f"(?s){start}(.*?){separator}(.*?){end}")

        def unescape_turn(role: Column, text: Column) -> Column:
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        roles, texts = (
            F.regexp_extract_all(formatted, turn_pattern, group) for group in (1, 2)
        )
        return F.zip_with(roles, texts, unescape_turn)

    def masked_texts(self, formatted: Column, spans: Column) -> Column:
        """Return an array with the unescaped text of each loss span."""

        def extract_spans(data: Column) -> Column:
            def extract_span(span: Column) -> Column:
                span_bytes = F.substring(
                    data, span["start"] + 1, span["end"] - span["start"]
                )
                return self.unescape(span_bytes.cast("string"))

            return F.transform(spans, extract_span)

        return let(formatted.cast("binary"), extract_spans)

    def _patterns(self) -> list[tuple[str, str]]:
        return [
            (re.escape(control[0]), re.escape(control[1:])) for control in self.controls
        ]


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_roles: Sequence[str] = ("assistant",),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as training text, ignoring other columns.

    Returns `conv_id`, `start`, `end`, `total_bytes`, `text` and `loss_spans`: the byte ranges in
    `text` of the messages from `loss_roles`. Each conversation produces one row unless it exceeds
    `part_bytes`. Longer ones are split at turn boundaries, with each row holding bytes `start` to
    `end` of `total_bytes`, so no task has to hold an entire conversation.

    Null roles and texts are treated as empty. Turns are sorted by turn number (nulls last), then by
    role and text. Duplicate rows are kept. Rows with a null `conv_id` form one conversation.
    """
    source = AliasedTable(turns)
    overhead = sum(len(marker.encode()) for marker in template.controls[:3])
    rows = source.rows.select(
        source["conv_id"].alias("conv_id"),
        source["turn"].alias("turn"),
        source.text("role").alias("role"),
        source.text("text").alias("text"),
    )

    def group_into_parts(df: DataFrame, *, bounded: bool) -> DataFrame:
        turn = F.struct(
            template.escape(F.col("role")).alias("role"),
            template.escape(F.col("text")).alias("text"),
            F.col("role").isin(*loss_roles).alias("learned"),
        )
        size = (
            F.octet_length("said.role").cast("bigint")
            + F.octet_length("said.text")
            + overhead
        )
        escaped = df.select("conv_id", "turn", turn.alias("said"))
        with_sizes = escaped.withColumns(
            {"bytes": size, "origin": F.spark_partition_id()}
        )
        sort_keys = [F.isnull("turn"), "turn", "said", "origin"]
        totals = running_totals(
            with_sizes,
            keys=["conv_id"],
            order=sort_keys,
            amounts=["bytes"],
            bounded=bounded,
        )
        sorted_turns = F.sort_array(F.collect_list(F.struct("bytes_before", "said")))
        return totals.groupBy(
            "conv_id", F.floor(F.col("bytes_before") / part_bytes)
        ).agg(
            F.min("bytes_before").alias("start"),
            F.max(F.col("bytes_before") + F.col("bytes")).alias("end"),
            F.max("bytes_total").alias("total_bytes"),
            sorted_turns["said"].alias("turns"),
        )

    @F.arrow_udf("text string, loss_spans array<struct<start: int, end: int>>")
    def render_parts(parts: pa.Array) -> pa.Array:
        return _render_turns(parts, template)

    row_weight = 1 + F.octet_length("text") / _BYTES_PER_ROW
    parts = apply_by_group_size(rows, ["conv_id"], group_into_parts, row_weight)
    formatted = parts.withColumn("formatted", render_parts("turns"))
    return formatted.select("conv_id", "start", "end", "total_bytes", "formatted.*")


def _render_turns(parts: pa.ListArray, template: ChatTemplate) -> pa.StructArray:
    """Build the text and loss spans for each list of (role, text, learned) turns."""
    turns = parts.flatten()
    turn_counts = parts.value_lengths().to_numpy()
    turn_offsets = lengths_to_offsets(turn_counts)
    start, separator, end = (
        pa.repeat(marker, len(turns)) for marker in template.controls[:3]
    )
    columns = (start, turns.field("role"), separator, turns.field("text"), end)
    segments = [from_binary_array(column) for column in columns]

    lengths = np.stack([np.diff(offsets) for _, offsets in segments], axis=1)
    output_offsets = lengths_to_offsets(lengths.ravel())
    starts = output_offsets[:-1].reshape(lengths.shape)
    buffer = pa.allocate_buffer(output_offsets[-1])
    for i, (data, offsets) in enumerate(segments):
        _scatter(data, offsets, np.frombuffer(buffer, np.uint8), starts[:, i])
    part_offsets = output_offsets[turn_offsets * len(segments)]
    texts = to_binary_array(buffer, part_offsets).cast(pa.string())

    loss_mask = turns.field("learned").to_numpy(zero_copy_only=False)
    # The start offsets of a turn's last two segments are the start and end of its text.
    bounds = (starts[:, -2:] - np.repeat(part_offsets[:-1], turn_counts)[:, None])[
        loss_mask
    ]
    spans = pa.StructArray.from_arrays(
        list(bounds.T.astype(np.int32)), ["start", "end"]
    )
    span_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(loss_mask)[turn_offsets], spans
    )
    return pa.StructArray.from_arrays([texts, span_lists], ["text", "loss_spans"])


def _scatter(
    data: np.ndarray, offsets: np.ndarray, out: np.ndarray, starts: np.ndarray
) -> None:
    """Copy segment n of `data` to `out[starts[n]:]`, in chunks to bound the index array size."""
    shifts = starts - offsets[:-1]
    for low in range(0, len(data), _SCATTER_BYTES):
        high = min(low + _SCATTER_BYTES, len(data))
        indices = np.repeat(shifts, np.diff(offsets.clip(low, high))) + np.arange(
            low, high
        )
        out[indices] = data[low:high]
