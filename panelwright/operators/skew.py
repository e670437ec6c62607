"""Joins and per-group work that stay balanced when one key holds a large share of the rows.

Partial aggregation protects `groupBy`, but a join or a window sends all the rows of a key to one
task. Adaptive execution doesn't split windows, nor joins with a freshly aggregated side. So these
operators measure the keys first and pay for splitting only where a key is hot.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampType

from panelwright.sources.workspace import materialise

HOT_KEY_SETTING = "spark.panelwright.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
TASK_ROWS_SETTING = "spark.panelwright.taskRows"
DEFAULT_TASK_ROWS = 1_000_000
SMALL_TABLE_ROWS = 10_000

_MAX_TASKS = 4096
_BUCKETS_PER_TASK = 32
_GROUP_BUCKETS = 2**15
_SALTS_PER_TASK = 4
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_TASK_BYTES = 2**19
_SALT = "_salt"
_SUPPORTED_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_EXACT_TYPES = (IntegralType, StringType, DateType, TimestampType)


class GroupTransform(Protocol):
    """Work on whole groups. `bounded` says that each group fits in one task."""

    def __call__(self, rows: DataFrame, /, *, bounded: bool) -> DataFrame: ...


def task_count(spark: SparkSession) -> int:
    """The number of tasks that keeps every core busy."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def hot_key_threshold(spark: SparkSession) -> int:
    """The number of rows up to which a key is never worth splitting."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def estimate_salt_counts(
    df: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> Column | None:
    """An expression for the number of pieces that a row's key needs; None if no key is hot.

    A key is hot if it alone exceeds a task's fair share. Keys are counted in a fixed number of
    hash buckets, so the pass shuffles and collects at most 131,072 counts whatever the data. Keys
    that share a bucket with a hot one are split with it, which does no harm.
    """
    spark = df.sparkSession
    shares = min(task_count(spark), _MAX_TASKS)
    # Both sides of a join use this expression, and equal values of two types hash differently.
    types = df.select(*keys).schema.toNullable()
    typed_keys = [F.col(key.name).try_cast(key.dataType) for key in types]
    bucket = F.pmod(F.xxhash64(*typed_keys), F.lit(shares * _BUCKETS_PER_TASK)).cast(
        "int"
    )
    loads = dict(
        df.groupBy(bucket).agg(F.sum(F.lit(1) if weight is None else weight)).collect()
    )
    share = sum(loads.values()) / shares
    limit = max(hot_key_threshold(spark), share)
    hot = {
        number: math.ceil(_SALTS_PER_TASK * load / share)
        for number, load in loads.items()
        if load > limit
    }
    if not hot:
        return None
    pieces = F.map_from_arrays(F.lit(list(hot)), F.lit(list(hot.values())))
    return F.coalesce(F.try_element_at(pieces, bucket), F.lit(1))


def salt(df: DataFrame, pieces: Column) -> Column:
    """Deal the rows out over `pieces` values.

    The partition number separates exact copies. A task that is run again must deal its rows as
    before, so neither row order nor floating-point values, whose last digits may depend on that
    order, play any part.
    """
    values = [
        df[at]
        for at, field in enumerate(df.schema)
        if isinstance(field.dataType, _EXACT_TYPES)
    ]
    return F.pmod(F.xxhash64(F.spark_partition_id(), *values), pieces).cast("int")


def skew_aware_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join in which `rows` may have hot keys: inner, left, left_semi or left_anti.

    `table` is broadcast if it is within the session's broadcast threshold. Beyond that, it is a
    `salted_join`.
    """
    if how in _SUPPORTED_JOIN_TYPES and fits_broadcast(table):
        return rows.join(F.broadcast(table), _as_list(on), how)
    return salted_join(rows, table, on, how)


def salted_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join that deals out the `rows` of a hot key and repeats its matches for each part."""
    if how not in _SUPPORTED_JOIN_TYPES:
        raise ValueError(f"a {how} join can't be salted")
    keys = _as_list(on)
    pieces = estimate_salt_counts(rows, keys)
    if pieces is None:
        return rows.join(table, keys, how)
    salted = rows.withColumn(_SALT, F.when(pieces > 1, salt(rows, pieces)).otherwise(0))
    repeated = table.withColumn(_SALT, F.explode(F.sequence(F.lit(0), pieces - 1)))
    return salted.join(repeated, [*keys, _SALT], how).drop(_SALT)


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    work: GroupTransform,
    weight: Column | None = None,
) -> DataFrame:
    """Do `work` the cheap way on ordinary groups and the split way on hot ones, and unite both."""
    pieces = estimate_salt_counts(df, keys, weight)
    if pieces is None:
        return work(df, bounded=True)
    ordinary = work(df.filter(pieces == 1), bounded=True)
    return ordinary.unionByName(work(df.filter(pieces > 1), bounded=False))


def apply_in_sized_partitions(
    df: DataFrame, keys: Sequence[str], work: GroupTransform
) -> DataFrame:
    """Like `route_by_size`, but ordinary groups reach `work` shuffled into tasks of a set size.

    It is for groups that are many and small. Combining those before the shuffle saves little, and
    holds a whole input split in memory. Adaptive execution sizes the tasks after it by compressed
    bytes, which may stand for any number of rows. Here the number of tasks follows the number of
    rows, and aggregations and windows within the keys need no further shuffle.
    """
    spark, load = df.sparkSession, F.col("count")
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_GROUP_BUCKETS)).cast("int")
    loads = df.groupBy(bucket.alias("bucket")).count()
    if_heavy = F.when(load > hot_key_threshold(spark), F.struct("bucket", load))
    size, heavy = loads.agg(F.zeroifnull(F.sum(load)), F.collect_list(if_heavy)).first()

    cores = spark.sparkContext.defaultParallelism
    task_rows = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    tasks = cores * max(math.ceil(size / (cores * task_rows)), 1)
    hot = [
        number for number, rows in heavy if rows > size / max(tasks, task_count(spark))
    ]
    if not hot:
        return work(df.repartition(tasks, *keys), bounded=True)
    ordinary = work(
        df.filter(~bucket.isin(hot)).repartition(tasks, *keys), bounded=True
    )
    return ordinary.unionByName(work(df.filter(bucket.isin(hot)), bounded=False))


def estimated_bytes(df: DataFrame) -> int:
    """The size that Spark plans with, derived from the sizes of the files read."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Deal out a stored table that is too small to give each core a split, before costly work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(df)
    tasks = min(cores, size // _MIN_TASK_BYTES)
    is_lumpy = size < cores * _MIN_SPLIT_BYTES and len(df.inputFiles()) < tasks
    return df.repartition(tasks) if is_lumpy else df


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within `spark.sql.autoBroadcastJoinThreshold`."""
    settings = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= settings.autoBroadcastJoinThreshold()


def materialise_for_size_estimate(df: DataFrame) -> DataFrame:
    """Store a table that looks too large to broadcast, so that its real size decides.

    Spark's estimates ignore filters, so a short list picked from a large table looks large too.
    """
    return df if fits_broadcast(df) else materialise(df, "lookup")


def inline_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Turn a narrow table of at most `max_rows` rows into a literal; leave a longer one as it is.

    Spark sizes an aggregate by its input, so it would shuffle a whole panel to join it with twenty
    yearly averages. A pinned table has its true size and isn't computed again for each use.
    """
    head = df.limit(max_rows + 1).toArrow()
    return (
        df.sparkSession.createDataFrame(head, df.schema)
        if head.num_rows <= max_rows
        else df
    )


def _as_list(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)
