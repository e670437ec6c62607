"""Fast summary statistics for raw data that avoid a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.numbers import is_finite
from panelwright.operators.describe import QUARTILES


def estimate_quartiles(
    df: DataFrame, *, keys: Sequence[str], value: str, rank_error: float = 0.00025
) -> DataFrame:
    """Compute the exact count, min and max and approximate quartiles of finite values per group.

    Each estimate is an observed value whose rank is off by at most `rank_error` times the count.
    """
    estimates = F.percentile_approx(
        value, list(QUARTILES.values()), int(1 / rank_error)
    )
    return (
        df.filter(is_finite(value))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("value_count"),
            F.min(value).alias("min"),
            *[estimates[index].alias(name) for index, name in enumerate(QUARTILES)],
            F.max(value).alias("max"),
        )
    )


def estimate_distinct(value: Column, *, log2_entries: int = 14) -> Column:
    """Build an aggregate that estimates the distinct non-null count with a theta sketch.

    By default it is exact up to 16,384 values, with a standard error of 0.8% above that. The sketch
    keeps the smallest hashes, so duplicates, row order and partitioning don't change the estimate.
    """
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.theta_sketch_estimate(F.theta_sketch_agg(hashed, log2_entries))


def most_frequent(
    df: DataFrame, *, columns: Sequence[str], limit: int = 10
) -> DataFrame:
    """Return the `limit` most frequent values of each column, with `rank`, `freq` and `row_count`.

    A frequent-items sketch reports only values above its error bound, so it can return fewer than
    `limit`. Instead, values are counted exactly with map-side aggregation, and each task sends only
    its local top values to the final ranking.
    """
    string_df = df.select(*[F.col(name).cast("string") for name in columns])
    frequency_window = Window.partitionBy("column_name").orderBy(
        F.desc("freq"), "value"
    )
    return (
        string_df.unpivot([], list(columns), "column_name", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("freq"))
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= limit)
        .select(
            "column_name",
            "rank",
            "value",
            "freq",
            df.agg(F.count("*")).scalar().alias("row_count"),
        )
    )
