"""Profile every column of every CSV file in a bucket, and save per-file statistics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.bucket import profile
from panelwright.bucket.files import Bucket
from panelwright.bucket.statistics_files import (
    read_statistics,
    statistics_key,
    write_statistics,
)
from panelwright.sources.actions import run_concurrently
from panelwright.sources.versions import publish


@dataclass(frozen=True)
class BucketProfile:
    """Profiling results for a bucket.

    `statistics` holds each column's type, missing count and statistics, as read from the files.
    `statistics_files` maps each object key to its statistics file, and `unreadable` gives the
    reason a file has none. `summaries` is evaluated lazily and holds each file's `status`, shape
    and missing cells.
    """

    statistics: DataFrame
    summaries: DataFrame
    shapes: DataFrame
    rows_with_nulls: DataFrame
    statistics_files: DataFrame
    unreadable: DataFrame


def profile_folder(
    spark: SparkSession,
    root: str,
    report_folder: str,
    *,
    statistics_root: str | None = None,
) -> BucketProfile:
    """Profile the files under `root`, writing statistics next to them or to `statistics_root`."""
    return profile_bucket(
        Bucket.from_folder(spark, root), statistics_root or root, report_folder
    )


def profile_bucket(
    bucket: Bucket, statistics_root: str, report_folder: str
) -> BucketProfile:
    """Write `<key>_stats.csv` for each file, and publish the remaining profile tables.

    Input files are read once for all outputs. The outputs are excluded from a bucket's CSV files,
    so a rerun never profiles them.
    """
    spark, bucket = bucket.files.sparkSession, bucket.read_once()
    shapes = profile.shapes(bucket)
    statistics = profile.compute_column_statistics(bucket)
    output_key = statistics_key(spark, F.col("object_key"), statistics_root)
    tables = {
        "shapes": shapes,
        "rows_with_nulls": profile.rows_with_nulls(bucket),
        "statistics_files": shapes.select(
            "object_key", output_key.alias("statistics_key")
        ),
        "unreadable": bucket.unreadable,
    }
    empty_files = bucket.records().filter(F.col("column_count") == 0)
    written, reports = run_concurrently(
        spark,
        lambda: write_statistics(
            statistics, statistics_root, empty_files, bucket.unreadable
        ),
        lambda: publish(spark, report_folder, tables),
    )
    status = F.when(F.col("row_count").isNull(), "unreadable").otherwise("ok")
    summaries = profile.summarise_files(bucket).withColumn("status", status)
    return BucketProfile(read_statistics(written), summaries, **reports)
