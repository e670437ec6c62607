"""Profile all CSV files in a bucket at once: shapes, types, null counts and statistics.

Short rows are padded with nulls and extra fields are ignored. Columns are identified by position,
since names may be blank or duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.bucket.files import Bucket, explode_records
from panelwright.functions.csv_text import (
    as_integer,
    as_number,
    is_boolean,
    null_if_missing,
    split_fields,
)
from panelwright.operators.describe import (
    NUMBER_STATISTICS,
    TEXT_STATISTICS,
    count_where,
    number_statistics,
    null_count_aggregates,
    rank_numeric_values,
    text_statistics,
)
from panelwright.operators.skew import apply_by_group_size

DATA_TYPES = ("long", "double", "boolean", "string")
FILE_COLUMN_KEYS = ("object_key", "position", "column_name")


def shapes(bucket: Bucket) -> DataFrame:
    """Return the `row_count` and `column_count` of each readable file."""
    aggregates = F.sum("row_count").alias("row_count"), F.max("column_count").alias(
        "column_count"
    )
    return bucket.records().groupBy("object_key").agg(*aggregates)


def summarise_headers(bucket: Bucket) -> DataFrame:
    """Return the first object key, file count and row count for each distinct header."""
    return (
        bucket.records()
        .groupBy("object_key", "header")
        .agg(*_shape_aggregates())
        .where(F.col("column_count") > 0)
        .groupBy("header")
        .agg(
            F.min("object_key").alias("first_key"),
            F.count("*").alias("file_count"),
            F.sum("row_count").alias("row_count"),
        )
        .select("first_key", "header", "file_count", "row_count")
    )


def summarise_files(bucket: Bucket) -> DataFrame:
    """Return each file's `modified_at`, row and column counts, `null_cells` and `rows_with_nulls`.

    The four counts are null if and only if the file is unreadable.
    """
    nulls_per_row = F.transform(
        "records", lambda record: _count_missing_cells(split_fields(record))
    )
    nulls_per_block = F.aggregate("nulls", F.lit(0), lambda total, count: total + count)
    return (
        bucket.blocks()
        .withColumn("nulls", nulls_per_row)
        .groupBy("object_key", "modified_at")
        .agg(
            *_shape_aggregates(),
            F.sum(nulls_per_block).alias("null_cells"),
            F.sum(F.size(F.array_remove("nulls", 0))).alias("rows_with_nulls"),
        )
        .unionByName(bucket.unreadable.drop("reason"), allowMissingColumns=True)
    )


def rows_with_nulls(bucket: Bucket) -> DataFrame:
    """Return the `row_index`, `null_count` and `cells` of every data row with a missing value."""
    cells = F.transform(
        "header", lambda _, position: null_if_missing(F.get("fields", position))
    )
    return (
        explode_records(bucket.blocks())
        .withColumn("null_count", _count_missing_cells(F.col("fields")))
        .where(F.col("null_count") > 0)
        .select("object_key", "row_index", "null_count", cells.alias("cells"))
    )


def summarise_columns(bucket: Bucket) -> DataFrame:
    """Return `data_type`, `value_count`, `null_count` and `number_count` per file and column."""
    return (
        _explode_cells(bucket.blocks())
        .withColumn("number", as_number(F.col("text")))
        .groupBy(*FILE_COLUMN_KEYS)
        .agg(
            _infer_data_type(),
            *null_count_aggregates("text"),
            count_where(F.col("number").isNotNull()).alias("number_count"),
        )
    )


def type_drift(bucket: Bucket) -> DataFrame:
    """Count files, occurrences by type, and null, numeric and text cells for each column name."""
    return (
        summarise_columns(bucket)
        .groupBy("column_name")
        .agg(
            F.count_distinct("object_key").alias("file_count"),
            *[
                F.count_if(F.col("data_type") == t).alias(f"{t}_columns")
                for t in DATA_TYPES
            ],
            F.sum("null_count").alias("null_count"),
            F.sum("number_count").alias("number_count"),
            F.sum(F.col("value_count") - F.col("number_count")).alias("text_count"),
        )
    )


def compute_column_statistics(bucket: Bucket) -> DataFrame:
    """Compute the inferred type, counts and exact type-specific statistics per file and column.

    A typical file is profiled in a single task without shuffling its cells. Value counts are
    distributed across the cluster only for files too large for one task.
    """

    def describe(parts: DataFrame, *, bounded: bool) -> DataFrame:
        # Object keys share a common prefix, which makes sorting slow unless a hash comes first.
        keys = ["column_hash", *FILE_COLUMN_KEYS]
        value_counts = (
            _explode_cells(bucket.changed(parts=parts).blocks(by_file=bounded))
            .groupBy(*FILE_COLUMN_KEYS, "text")
            .agg(F.sum("n").alias("n"))
            .withColumn("number", as_number(F.col("text")))
            .withColumn("column_hash", F.xxhash64(*FILE_COLUMN_KEYS))
        )
        return (
            rank_numeric_values(
                value_counts, keys=keys, then_by=["text"], bounded=bounded
            )
            .groupBy(*keys)
            .agg(
                _infer_data_type(),
                *null_count_aggregates("text"),
                *text_statistics(),
                *number_statistics(),
            )
            .drop("column_hash")
        )

    statistics = apply_by_group_size(
        bucket.parts, ["object_key"], describe, weight=bucket.part_cells()
    )
    is_numeric = F.col("data_type").isin("long", "double")
    is_text = ~is_numeric & (F.col("value_count") > 0)
    return statistics.withColumns(
        {name: F.when(is_text, F.col(name)) for name in TEXT_STATISTICS}
        | {name: F.when(is_numeric, F.col(name)) for name in NUMBER_STATISTICS}
    )


def _explode_cells(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per cell, with its `text` (null if missing) and a count `n` of 1.

    An empty block yields one row per column with a count of 0, so its columns are still reported.
    """
    return (
        blocks.select(
            "object_key", "header", F.transform("records", split_fields).alias("rows")
        )
        .select(
            "object_key",
            "rows",
            F.posexplode_outer("header").alias("position", "column_name"),
        )
        .where(F.col("position").isNotNull())
        .select(*FILE_COLUMN_KEYS, F.explode_outer("rows").alias("fields"))
        .select(
            *FILE_COLUMN_KEYS,
            null_if_missing(F.get("fields", "position")).alias("text"),
            F.col("fields").isNotNull().cast("int").alias("n"),
        )
    )


def _infer_data_type() -> Column:
    """Build an aggregate over value counts that infers the narrowest type for the whole column.

    As in pandas, long and boolean are not nullable, and a column with only missing values is
    inferred as double.
    """
    text, cell_count = F.col("text"), F.sum("n")
    is_number = F.col("number").isNotNull()
    return (
        F.when(cell_count == 0, "string")
        .when(
            count_where(is_number & as_integer(text).isNotNull()) == cell_count, "long"
        )
        .when(count_where(is_number) == count_where(text.isNotNull()), "double")
        .when(count_where(~is_number & is_boolean(text)) == cell_count, "boolean")
        .otherwise("string")
        .alias("data_type")
    )


def _count_missing_cells(fields: Column) -> Column:
    column_count = F.size("header")
    non_null_cells = F.filter(
        F.slice(fields, 1, column_count), lambda cell: null_if_missing(cell).isNotNull()
    )
    return column_count - F.size(non_null_cells)


def _shape_aggregates() -> list[Column]:
    return [
        F.sum(F.size("records")).alias("row_count"),
        F.max(F.size("header")).alias("column_count"),
    ]
