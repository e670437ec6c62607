"""Exact descriptive statistics.

All statistics derive from value counts: one row per group and distinct value, with the value in
`number` or `text` and its count in `n`. Counts are aggregated map-side, so a frequent value
shuffles one row per task. Quartiles use running totals over those counts, because Spark's built-in
`percentile` holds all distinct values of a group in one task's memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from panelwright.functions.numbers import finite
from panelwright.operators.ordered import running_totals
from panelwright.operators.reshape import union_tables
from panelwright.operators.schema import named
from panelwright.sources.literals import literal_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
TEXT_STATISTICS = ("unique_count", "top", "freq")
NUMBER_STATISTICS = ("mean", "std", "min", *QUARTILES, "max")


def describe_numbers(df: DataFrame, *, keys: Sequence[str], value: str) -> DataFrame:
    """Compute `value_count`, `null_count` and `NUMBER_STATISTICS` of finite values per group."""
    counts = df.groupBy(*keys, finite(value).alias("number")).agg(
        F.count("*").alias("n")
    )
    ranked = rank_numeric_values(counts, keys=keys)
    return ranked.groupBy(*keys).agg(
        *null_count_aggregates("number"), *number_statistics()
    )


def describe_texts(df: DataFrame, *, keys: Sequence[str], value: str) -> DataFrame:
    """Compute `value_count`, `null_count` and `TEXT_STATISTICS` of non-null values per group."""
    counts = df.groupBy(*keys, F.col(value).alias("text")).agg(F.count("*").alias("n"))
    return counts.groupBy(*keys).agg(*null_count_aggregates("text"), *text_statistics())


def describe_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its row count, null count and type-specific statistics.

    Numeric columns get `NUMBER_STATISTICS` and all others `TEXT_STATISTICS`. Each column is read
    once.
    """
    numeric = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    other = [name for name in df.columns if name not in numeric]
    stats = union_tables(
        [
            describe_numbers(
                _unpivot_columns(df, numeric, "double"),
                keys=["column_name"],
                value="cell",
            ),
            describe_texts(
                _unpivot_columns(df, other, "string"),
                keys=["column_name"],
                value="cell",
            ),
        ]
    )
    names = literal_table(
        df.sparkSession, [(name,) for name in df.columns], "column_name string"
    )
    return (
        names.join(stats, "column_name", "left")
        .na.fill(0, ["null_count", "value_count"])
        .select(
            "column_name",
            (F.col("null_count") + F.col("value_count")).alias("row_count"),
            "null_count",
            "value_count",
            F.nullifzero("unique_count").alias("unique_count"),
            "top",
            "freq",
            *NUMBER_STATISTICS,
        )
    )


def rank_numeric_values(
    counts: DataFrame,
    *,
    keys: Sequence[str],
    then_by: Sequence[str] = (),
    bounded: bool = False,
) -> DataFrame:
    """Add running totals to value counts for `number_statistics`, breaking ties by `then_by`."""
    weighted = counts.withColumns(
        {
            "numbers": F.when(F.col("number").isNotNull(), F.col("n")).otherwise(0),
            "mass": F.coalesce(F.col("number") * F.col("n"), F.lit(0.0)),
        }
    )
    return running_totals(
        weighted,
        keys=keys,
        order=["number", *then_by],
        amounts=["numbers", "mass"],
        bounded=bounded,
    )


def count_where(condition: Column) -> Column:
    """Build an aggregate that sums the value counts matching `condition`."""
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def null_count_aggregates(value: str) -> list[Column]:
    """Build the `value_count` and `null_count` aggregates over value counts."""
    return [
        count_where(F.col(value).isNotNull()).alias("value_count"),
        count_where(F.col(value).isNull()).alias("null_count"),
    ]


def text_statistics() -> list[Column]:
    """Build text aggregates over value counts. Ties for `top` go to the first by code point."""
    text, n = F.col("text"), F.col("n")
    return [
        F.count(text).alias("unique_count"),
        F.min(F.when(text.isNotNull(), F.struct(-n, text)))["text"].alias("top"),
        F.max(F.when(text.isNotNull(), n)).alias("freq"),
    ]


def number_statistics() -> list[Column]:
    """Build aggregates over `rank_numeric_values` output, using the sample standard deviation."""
    weight, count = F.col("numbers"), F.sum("numbers")
    min_value = F.min("number")
    max_value = F.max("number")
    mean = F.try_divide("mass_total", "numbers_total")
    # Corrected two-pass variance: centring preserves precision when values are far from 0, and
    # the mean of the deviations compensates for rounding error in `mean`.
    deviation = F.col("number") - mean
    correction = F.try_divide(F.sum(weight * deviation), count)
    sum_of_squares = (
        F.sum(weight * deviation * deviation) - count * correction * correction
    )
    variance = F.when(count > 1, F.greatest(sum_of_squares, F.lit(0.0)) / (count - 1))
    return [
        F.when(min_value == max_value, min_value).otherwise(F.max(mean)).alias("mean"),
        F.sqrt(variance).alias("std"),
        min_value.alias("min"),
        *[
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
        max_value.alias("max"),
    ]


def _quantile(probability: float) -> Column:
    """Linearly interpolate the sorted values at zero-based rank `probability * (count - 1)`."""
    rank = (F.col("numbers_total") - 1) * probability
    lower = F.max(F.when(F.col("numbers_before") <= F.floor(rank), F.col("number")))
    upper = F.max(F.when(F.col("numbers_before") <= F.ceil(rank), F.col("number")))
    fraction = F.max(rank - F.floor(rank))
    return F.when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    if not columns:
        return literal_table(
            df.sparkSession, [], f"column_name string, cell {data_type}"
        )
    cast_df = df.select(*[named(name).cast(data_type).alias(name) for name in columns])
    return cast_df.unpivot([], [named(name) for name in columns], "column_name", "cell")
