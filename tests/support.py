"""Shared test helpers."""

from __future__ import annotations

import contextlib
import io
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@contextlib.contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def inject_failure(df: DataFrame) -> DataFrame:
    """Add a filter to `df` that raises an error at execution time."""
    return df.filter(F.assert_true(F.spark_partition_id() < 0).isNull())


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented `df` and a function reporting how many times it has been scanned."""
    row_count = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition. Hashing prevents column pruning."""
    partition_stats = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.xxhash64(*df.columns))
    )
    sizes = [size for _, size, _ in partition_stats.collect()]
    return max(sizes) / sum(sizes)


def write_files(root: Path, contents: Mapping[str, str | bytes]) -> str:
    for key, body in contents.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(body.encode() if isinstance(body, str) else body)
    return str(root)
