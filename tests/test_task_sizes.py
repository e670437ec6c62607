"""Partition count must scale with the number of observations so that task size stays bounded."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.jobs.observation_store import ObservationStore
from panelwright.operators.skew import HOT_KEY_SETTING, TASK_ROWS_SETTING
from panelwright.panel import audits, series
from panelwright.sources.workspace import materialise
from panelwright.streaming import observations as streaming
from panelwright.streaming.feed import computed_once
from tests.support import get_max_partition_fraction, get_physical_plan, settings

ROWS = 4000
TASK_ROWS = 200


@pytest.fixture
def observations(spark):
    """One series per place, with the value 10 in 2011 and 30 in 2013."""
    df = spark.range(ROWS, numPartitions=1).selectExpr(
        "concat('geo/', id div 2) AS place_id",
        "'Count_Person' AS variable",
        "string(2011 + id % 2 * 2) AS date",
        "double(10 + id % 2 * 20) AS value",
        "timestamp_seconds(1609459200 + id) AS fetched_at",
    )
    with settings(spark, {TASK_ROWS_SETTING: str(TASK_ROWS)}):
        yield materialise(df, "observations")


def count_by_columns(df: DataFrame, *columns: str) -> set[tuple]:
    return set(map(tuple, df.groupBy(*columns).count().collect()))


def assert_small_partitions(df: DataFrame) -> None:
    assert get_max_partition_fraction(df) < 2 * TASK_ROWS / ROWS


def test_pct_change_uses_small_partitions(observations):
    changes_df = series.pct_change(observations)
    assert count_by_columns(changes_df, "date", "pct_change") == {
        ("2011", None, 2000),
        ("2013", 2.0, 2000),
    }
    assert_small_partitions(changes_df)


def test_hot_key_series_is_split_across_partitions(spark, observations):
    date_col = F.unix_seconds("fetched_at").cast("string")
    hot_key_df = observations.withColumns(
        {"place_id": F.lit(None).cast("string"), "date": date_col}
    )
    with settings(spark, {HOT_KEY_SETTING: "20"}):
        changes_df = series.pct_change(observations.union(hot_key_df))
        assert changes_df.count() == 2 * ROWS
        hot_changes_df = changes_df.filter("place_id IS NULL")
        assert count_by_columns(hot_changes_df, "pct_change") == {
            (None, 1),
            (2.0, 2000),
            (10 / 30 - 1, 1999),
        }
        assert get_max_partition_fraction(hot_changes_df) < 0.5


def test_batches_are_stored_and_merged_in_small_partitions(
    spark, observations, tmp_path
):
    store = ObservationStore(spark, str(tmp_path))
    store.backfill(observations)
    stored_df = store.read()
    assert count_by_columns(stored_df, "date", "value") == {
        ("2011", 10.0, 2000),
        ("2013", 30.0, 2000),
    }
    assert len(stored_df.inputFiles()) >= ROWS / TASK_ROWS
    assert_small_partitions(stored_df)


def test_duplicate_fetch_check_uses_small_partitions(
    spark, observations, tmp_path, monkeypatch
):
    def compute_with_partition_check(batch_df):
        assert_small_partitions(batch_df)
        return computed_once(batch_df)

    monkeypatch.setattr(streaming, "computed_once", compute_with_partition_check)
    monitor = streaming.FetchMonitor(spark, str(tmp_path))
    monitor.store(observations, 0)
    monitor.store(observations, 1)
    assert [row[2:] for row in monitor.result().collect()] == [(2 * ROWS, ROWS, 0)]


def test_coverage_partitions_skewed_place_by_series(spark, observations):
    skewed_df = observations.withColumn("variable", F.col("place_id"))
    skewed_df = skewed_df.withColumn("place_id", F.substring("variable", 1, 3))
    places_df = spark.sql("SELECT 'geo' AS place_id")
    names_df = places_df.selectExpr(
        "*", "'name' AS property", "0 AS position", "'All' AS value"
    )
    coverage_df = audits.coverage(skewed_df, places_df, names_df)
    shuffle_pattern = r"hashpartitioning\(place_id#\d+, variable#\d+, (\d+)"
    assert re.findall(shuffle_pattern, get_physical_plan(coverage_df)) == [
        str(ROWS // TASK_ROWS)
    ]
    assert coverage_df.collect() == [
        ("geo", True, "All", ROWS, 2000, ROWS, "2011", "2013")
    ]


def test_fill_gaps_uses_one_shuffle_and_small_partitions(observations):
    filled_df = series.fill_gaps(observations)
    assert get_physical_plan(filled_df).count("Exchange ") == 1
    assert count_by_columns(filled_df.filter("filled"), "year", "value") == {
        (2012, 20.0, 2000)
    }
    assert_small_partitions(filled_df)


def test_current_values_uses_small_partitions_without_map_side_aggregation(
    observations,
):
    current_df = series.current_values(observations)
    _, pre_shuffle_plan = get_physical_plan(current_df).split("Exchange ")
    assert "Aggregate" not in pre_shuffle_plan
    assert count_by_columns(current_df, "date", "value") == {
        ("2011", 10.0, 2000),
        ("2013", 30.0, 2000),
    }
    assert_small_partitions(current_df)
