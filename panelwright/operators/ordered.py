"""Window aggregates over preceding rows that scale to groups of any size.

A window processes each group in a single task. Unless the caller marks groups as `bounded`, each
row is first assigned to a range of the global sort order. Each range of a group then gets a
carry-in row that aggregates the preceding ranges, so the window only has to run within one range.
The rows are shuffled once.

The sort order is ascending with nulls first. Tied rows must be interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelwright.operators.skew import SMALL_TABLE_ROWS, hot_key_threshold, task_count
from panelwright.sources.workspace import checkpoint

_RANGE_ID = "_slice"
_IS_CARRY_IN = "_opening"
_GLOBAL_KEY = "_whole_table"

# Together these limit the size of the sample used to choose range boundaries.
_MAX_RANGES = 2**14
_SAMPLES_PER_RANGE = 64


def running_totals(
    df: DataFrame,
    *,
    order: Sequence[Column | str],
    amounts: Sequence[str],
    keys: Sequence[str] = (),
    bounded: bool = False,
) -> DataFrame:
    """Add `<amount>_before` (the sum over preceding rows) and `<amount>_total` per group."""
    if not keys:
        keyed_df = df.withColumn(_GLOBAL_KEY, F.lit(0))
        return running_totals(
            keyed_df, order=order, amounts=amounts, keys=[_GLOBAL_KEY], bounded=bounded
        ).drop(_GLOBAL_KEY)

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(name).over(window), F.lit(0))

    def sum_group(name: str, window: WindowSpec) -> Column:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(name).over(full_window).alias(f"{name}_total")

    df, ranged_df = (df, None) if bounded else _assign_range_partitions(df, keys, order)
    if ranged_df is None:
        window = _preceding_rows_window(keys, order)
        return df.select(
            "*",
            *[sum_preceding(name, window).alias(f"{name}_before") for name in amounts],
            *[sum_group(name, window) for name in amounts],
        )

    preceding_ranges = _preceding_rows_window(keys, [_RANGE_ID])
    carry_in_df = (
        ranged_df.groupBy(*keys, _RANGE_ID)
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .select(
            *keys,
            _RANGE_ID,
            *[sum_preceding(name, preceding_ranges).alias(name) for name in amounts],
            *[sum_group(name, preceding_ranges) for name in amounts],
        )
    )
    window = _preceding_in_range_window(keys, order)
    return _apply_carry_in(
        carry_in_df,
        ranged_df,
        *[sum_preceding(name, window).alias(f"{name}_before") for name in amounts],
        *[
            F.first(f"{name}_total").over(window).alias(f"{name}_total")
            for name in amounts
        ],
    )


def with_row_number(
    df: DataFrame,
    *,
    order: Sequence[Column | str],
    name: str,
    keys: Sequence[str] = (),
    bounded: bool = False,
) -> DataFrame:
    """Add a consecutive, zero-based bigint row number within each group."""
    ones_df = df.withColumn("_row", F.lit(1).cast("bigint"))
    totals = running_totals(
        ones_df, order=order, amounts=["_row"], keys=keys, bounded=bounded
    )
    return totals.withColumnRenamed("_row_before", name).drop("_row", "_row_total")


def with_previous_value(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: str,
    value: str,
    name: str,
    bounded: bool = False,
) -> DataFrame:
    """Add the last non-null `value` from the group's preceding rows."""
    last_non_null = F.last(value, ignorenulls=True)
    df, ranged_df = (
        (df, None) if bounded else _assign_range_partitions(df, keys, [order])
    )
    if ranged_df is None:
        return df.withColumn(
            name, last_non_null.over(_preceding_rows_window(keys, [order]))
        )

    carry_in_df = (
        ranged_df.groupBy(*keys, _RANGE_ID)
        .agg(
            F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias(value)
        )
        .withColumn(
            value, last_non_null.over(_preceding_rows_window(keys, [_RANGE_ID]))
        )
    )
    previous = last_non_null.over(_preceding_in_range_window(keys, [order]))
    return _apply_carry_in(carry_in_df, ranged_df, previous.alias(name))


def _assign_range_partitions(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the checkpointed input and a copy with range IDs (None if too small to need them).

    Range IDs are assigned by binary search over sampled boundaries, which avoids the shuffle that
    range partitioning would need. The boundaries affect only how balanced the ranges are.
    """
    spark = df.sparkSession
    checkpointed_df = checkpoint(df)
    row_count = checkpointed_df.count()
    num_ranges = min(task_count(spark), _MAX_RANGES)
    if row_count <= min(SMALL_TABLE_ROWS, hot_key_threshold(spark)):
        return checkpointed_df, None

    sort_cols = [F.col(col) if isinstance(col, str) else col for col in (*keys, *order)]
    sort_key = F.struct(
        *[col.alias(f"_{index}") for index, col in enumerate(sort_cols)]
    )
    stride = max(row_count // (num_ranges * _SAMPLES_PER_RANGE), 1)
    sample = checkpointed_df.filter(F.xxhash64(sort_key) % stride == 0).agg(
        F.sort_array(F.collect_set(sort_key)).alias("places")
    )

    def quantile(index: Column) -> Column:
        return F.get("places", (index / num_ranges * F.size("places")).cast("int"))

    quantiles = F.transform(F.sequence(F.lit(1), F.lit(num_ranges)), quantile)
    bounds = checkpoint(sample.select(quantiles.alias("bounds"))).scalar()
    ranged_df = checkpointed_df.withColumn(_RANGE_ID, F.lit(0))
    range_id = F.col(_RANGE_ID)
    for step in (2**power for power in reversed(range((num_ranges - 1).bit_length()))):
        in_upper_half = F.get(bounds, range_id + step - 1) <= sort_key
        ranged_df = ranged_df.withColumn(
            _RANGE_ID, F.when(in_upper_half, range_id + step).otherwise(range_id)
        )
    return checkpointed_df, ranged_df


def _apply_carry_in(
    carry_in_df: DataFrame, ranged_df: DataFrame, *exprs: Column
) -> DataFrame:
    df = ranged_df.withColumn(_IS_CARRY_IN, F.lit(False))
    return (
        df.unionByName(
            carry_in_df.withColumn(_IS_CARRY_IN, F.lit(True)), allowMissingColumns=True
        )
        .repartitionById(task_count(ranged_df.sparkSession), _RANGE_ID)
        .select(*df.columns, *exprs)
        .filter(~F.col(_IS_CARRY_IN))
        .drop(_RANGE_ID, _IS_CARRY_IN)
    )


def _preceding_in_range_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return _preceding_rows_window([_RANGE_ID, *keys], [F.desc(_IS_CARRY_IN), *order])


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
