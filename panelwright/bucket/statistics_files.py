"""Read and write per-file statistics as sidecar CSV files named `<key>_stats.csv`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.bucket.files import STATISTICS_SUFFIX
from panelwright.functions.csv_text import join_fields, split_fields, split_records
from panelwright.operators.describe import NUMBER_STATISTICS
from panelwright.operators.reshape import union_tables
from panelwright.operators.skew import task_count
from panelwright.sources.object_folder import (
    is_valid_object_key,
    read_ranges,
    write_objects,
)

COLUMNS = {
    "position": "int",
    "column_name": "string",
    "data_type": "string",
    "value_count": "bigint",
    "null_count": "bigint",
    "unique_count": "bigint",
    "top": "string",
    "freq": "bigint",
    **dict.fromkeys(NUMBER_STATISTICS, "double"),
}
RENAMED_FOLDER = "_renamed"


def statistics_key(spark: SparkSession, source_key: Column, root: str) -> Column:
    """Return the object key for a source file's statistics.

    Object stores allow keys that aren't valid paths, such as `../a.csv`, and keys whose directory
    would collide with another file's statistics. These fall back to a hash of the key.
    """
    sidecar_key = F.concat(source_key, F.lit(STATISTICS_SUFFIX))
    hashed_key = F.concat(
        F.lit(f"{RENAMED_FOLDER}/"), F.sha2(source_key, 256), F.lit(STATISTICS_SUFFIX)
    )
    is_valid = is_valid_object_key(spark, sidecar_key, root) & ~source_key.contains(
        f"{STATISTICS_SUFFIX}/"
    )
    return F.when(is_valid, sidecar_key).otherwise(hashed_key)


def write_statistics(
    statistics: DataFrame,
    root: str,
    empty_files: DataFrame,
    unreadable_files: DataFrame,
) -> DataFrame:
    """Write one file per `object_key`, with one line per column, and return a manifest.

    Keys in `empty_files` get a header-only file. Keys in `unreadable_files` get one only if they
    have statistics from an earlier run, so that stale values are overwritten.
    """
    spark = statistics.sparkSession
    line = F.struct("position", join_fields(*map(F.col, COLUMNS)).alias("text"))
    rows = union_tables(
        [
            statistics.select(
                "object_key", line.alias("line"), F.lit(True).alias("readable")
            ),
            empty_files.select("object_key", F.lit(True).alias("readable")),
            unreadable_files.select("object_key", F.lit(False).alias("readable")),
        ]
    )
    # The collected list is bounded by the source file's column count, regardless of its row count.
    lines = F.array_prepend(
        F.sort_array(F.collect_list("line"))["text"], ",".join(COLUMNS)
    )
    body = F.concat(F.array_join(lines, "\n"), F.lit("\n"))
    files = (
        rows.repartition(task_count(spark), "object_key")
        .groupBy(F.col("object_key").alias("source_key"), "readable")
        .agg(body.alias("body"))
        .withColumn("object_key", statistics_key(spark, F.col("source_key"), root))
    )
    return write_objects(files, root, may_create=F.col("readable")).drop("readable")


def read_statistics(manifest: DataFrame) -> DataFrame:
    """Read the files in a `write_statistics` manifest as typed rows."""
    file_ranges = manifest.withColumns({"start": F.lit(0), "end": F.col("size_bytes")})
    rows = F.transform(split_records(F.col("content").cast("string")), split_fields)
    typed_columns = [
        F.nullif(F.get("fields", position), F.lit("")).cast(data_type).alias(name)
        for position, (name, data_type) in enumerate(COLUMNS.items())
    ]
    return (
        read_ranges(file_ranges)
        .select("source_key", F.posexplode(rows).alias("line", "fields"))
        .filter(F.col("line") > 0)
        .select(F.col("source_key").alias("object_key"), *typed_columns)
        .na.fill("", ["column_name"])
    )
