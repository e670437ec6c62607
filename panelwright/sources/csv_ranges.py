"""Read CSV files as record batches, splitting large files on record boundaries for parallel reads.

Splitting follows the parsing rules of `csv_text`, so the records don't depend on the range size.
"""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.csv_text import (
    BYTE_ORDER_MARK,
    split_fields,
    split_records,
    strip_byte_order_mark,
)
from panelwright.sources.object_folder import read_ranges, scan_ranges
from panelwright.sources.workspace import checkpoint

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTES_PER_RANGE = 32 * 2**20

# Quote states (a quote here would open, close or be literal) and a prefix that produces each.
_OPENS, _CLOSES, _IS_TEXT = range(3)
_QUOTE_STATE_PREFIXES = (b",", b',"', b"x")

# Match sequences of non-quote bytes, literal mid-field quotes and quoted text.
_TO_OPEN_QUOTE = re.compile(rb'(?:[^"]++|(?<=[^,\n"])"++|"[^"]*+")*+')
_TO_RECORD_END = re.compile(rb'(?:[^"\n]++|(?<=[^,\n"])"++|"[^"]*+")*+\n')


def split_files(files_df: DataFrame, range_bytes: int) -> DataFrame:
    """Split uncompressed files into record-aligned ranges of about `range_bytes` or one record."""
    is_large = F.col("size_bytes") > range_bytes
    full_range = {"start": F.lit(0).cast("bigint"), "end": F.col("size_bytes")}
    small_files_df = files_df.filter(~is_large).withColumns(
        full_range | _file_start_columns()
    )
    if files_df.filter(is_large).isEmpty():
        return small_files_df
    ranges_df = _split_record_ranges(files_df.filter(is_large), range_bytes)
    return small_files_df.unionByName(checkpoint(_with_header_and_offset(ranges_df)))


def read_record_batches(splits_df: DataFrame) -> DataFrame:
    """Add the file's `header` and the split's data `records`, which begin at row `first_row`.

    A split is a range from `split_files`, or a whole file with its `body`. A file without records
    has an empty header.
    """
    if "body" in splits_df.columns:
        records = split_records(strip_byte_order_mark(F.col("body")))
        records_df = splits_df.withColumns({"records": records} | _file_start_columns())
    else:
        records_df = _read_records(splits_df)
    header = split_fields(F.coalesce("header_record", F.get("records", 0)))
    after_header = F.when(
        F.col("records_before") == 0, F.slice("records", 2, F.size("records"))
    )
    return records_df.withColumns(
        {
            "header": F.coalesce(header, F.array()),
            "first_row": F.greatest(F.col("records_before") - 1, F.lit(0)),
            "records": after_header.otherwise(F.col("records")),
        }
    )


def _split_record_ranges(files_df: DataFrame, range_bytes: int) -> DataFrame:
    """Split large files into byte ranges aligned to record boundaries.

    A newline ends a record only outside quotes, and a range's initial quote state is unknown. Each
    range therefore reports a candidate split point and an end state for every possible initial
    state. Chaining those states from the start of the file selects the correct split points.
    """
    start, size = F.col("start"), F.col("size_bytes")
    # The byte order mark must fit entirely in the first range.
    step = max(range_bytes, len(BYTE_ORDER_MARK.encode()))
    ranges_df = files_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), size - 1, F.lit(step)))
    )
    ranges_df = ranges_df.withColumn("end", F.least(start + step, size))
    candidates_df = scan_ranges(
        ranges_df,
        _find_split_candidates,
        "has_quote boolean, cuts array<int>, leaves array<int>",
    )
    return candidates_df.groupBy("object_key").applyInArrow(
        _select_split_points, ranges_df.schema
    )


def _find_split_candidates(
    content: bytes, start: int
) -> tuple[bool, list[int | None], list[int]]:
    without_bom = (
        content.removeprefix(BYTE_ORDER_MARK.encode()) if start == 0 else content
    )
    split_offsets, end_states = [], []
    for prefix in _QUOTE_STATE_PREFIXES:
        text = prefix + without_bom
        record_match = _TO_RECORD_END.match(text)
        split_offsets.append(
            record_match and record_match.end() + len(content) - len(text)
        )
        end_states.append(_quote_state_after(text))
    return b'"' in content, split_offsets, end_states


def _quote_state_after(text: bytes) -> int:
    stripped = text.rstrip(b'"')
    in_quotes = _TO_OPEN_QUOTE.match(stripped).end() < len(stripped)
    if not in_quotes and not stripped.endswith((b",", b"\n")):
        return _IS_TEXT
    return _CLOSES if (in_quotes + len(text) - len(stripped)) % 2 else _OPENS


def _select_split_points(candidates: pa.Table) -> pa.Table:
    """Return one file's ranges, merging any without a record boundary into the previous range."""
    rows = candidates.sort_by("start").to_pylist()
    last_quoted_start = max(
        (row["start"] for row in rows if row["has_quote"]), default=-1
    )
    size = rows[-1]["end"]
    quote_state = _OPENS
    starts = [0]
    for row in rows:
        # The parser treats an unclosed quote as literal text.
        offset = row["cuts"][
            quote_state if row["start"] <= last_quoted_start else _IS_TEXT
        ]
        if row["start"] and offset and row["start"] + offset < size:
            starts.append(row["start"] + offset)
        quote_state = row["leaves"][quote_state]
    ranges = [
        rows[0] | {"start": a, "end": b} for a, b in zip(starts, [*starts[1:], size])
    ]
    return pa.Table.from_pylist(
        ranges, candidates.drop_columns(["has_quote", "cuts", "leaves"]).schema
    )


def _file_start_columns() -> dict[str, Column]:
    return {
        "records_before": F.lit(0).cast("bigint"),
        "header_record": F.lit(None).cast("string"),
    }


def _with_header_and_offset(ranges_df: DataFrame) -> DataFrame:
    """Add the file's header and the number of preceding records to each range."""
    preceding_window = (
        Window.partitionBy("object_key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_df = _read_records(ranges_df).select(
        *ranges_df.columns,
        F.size("records").alias("count"),
        F.get("records", 0).alias("first"),
    )
    return counts_df.select(
        *ranges_df.columns,
        F.zeroifnull(F.sum("count").over(preceding_window)).alias("records_before"),
        F.first("first", ignorenulls=True)
        .over(preceding_window)
        .alias("header_record"),
    )


def _read_records(ranges_df: DataFrame) -> DataFrame:
    text = F.make_valid_utf8(F.col("content").cast("string"))
    without_bom = F.when(F.col("start") == 0, strip_byte_order_mark(text)).otherwise(
        text
    )
    return (
        read_ranges(ranges_df)
        .withColumn("records", split_records(without_bom))
        .drop("content")
    )
