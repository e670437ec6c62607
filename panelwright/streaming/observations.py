"""Streaming jobs that consume observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.dates import utc_day
from panelwright.functions.numbers import is_finite
from panelwright.operators.reshape import union_tables
from panelwright.operators.skew import apply_in_sized_partitions
from panelwright.panel.measures import MEASURES, PANEL_YEARS, Measure
from panelwright.panel.series import POINT_KEY, pivot_measures_by_year
from panelwright.sources.stored_table import StoredTable
from panelwright.streaming.feed import FeedJob, computed_once


class PanelAssembly(FeedJob):
    """Upserts panel rows as their measures are added, revised or retracted.

    Streaming state holds the latest fetch of each measure per place and year. Incomplete rows are
    also stored and act as tombstones, so a retraction removes the earlier row from the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        measures: Sequence[Measure] = MEASURES,
        years: Sequence[int] = PANEL_YEARS,
    ) -> None:
        super().__init__(spark, job_dir)
        self._measures, self._years = measures, years
        self._columns = [measure.column for measure in measures]
        measures_ddl = ", ".join(f"{name} double" for name in self._columns)
        schema = f"place_id string, year int, {measures_ddl}, updated_at timestamp, batch_id bigint"
        self._rows = StoredTable(spark, f"{job_dir}/panel", schema, self._newest)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return pivot_measures_by_year(stream_df, self._measures, self._years)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._rows.has_batch(batch_id):
            # A replayed batch must still be evaluated for the streaming state to advance.
            batch_df.count()
        self._rows.append(batch_df.withColumn("batch_id", F.lit(batch_id)), batch_id)

    def result(self) -> DataFrame:
        return self._rows.read().drop("batch_id").na.drop(subset=self._columns)

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest = F.max_by(
            F.struct(*self._columns, "updated_at", "batch_id"), "batch_id"
        )
        key_cols = ("place_id", "year")
        return (
            rows.groupBy(*key_cols)
            .agg(latest.alias("newest"))
            .select(*key_cols, "newest.*")
        )


class FetchMonitor(FeedJob):
    """Counts delivered, distinct and missing observations by UTC fetch date and variable.

    Detecting arbitrarily late duplicates requires the full fetch history. That is as large as the
    input, so it is stored in Parquet partitioned by day instead of in streaming state, and each
    micro-batch reads only the partitions it has rows for.
    """

    _FETCH = ("day", *POINT_KEY, "fetched_at")
    _COUNTS = ("delivered_rows", "distinct_rows", "missing_rows")

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        counts_ddl = "day date, variable string, " + ", ".join(
            f"{c} bigint" for c in self._COUNTS
        )
        fetch_ddl = "day date, place_id string, variable string, date string, fetched_at timestamp"
        self._counts = StoredTable(spark, f"{job_dir}/counts", counts_ddl, self._summed)
        self._fetches = StoredTable(
            spark, f"{job_dir}/fetches", fetch_ddl, partition_by="day"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def aggregate_fetches(rows: DataFrame, *, bounded: bool) -> DataFrame:
            return rows.groupBy(*self._FETCH).agg(
                F.count("*").alias("copies"),
                F.bool_or(~is_finite("value")).alias("missing"),
            )

        dated_df = batch_df.withColumn("day", utc_day("fetched_at"))
        fetches_df = apply_in_sized_partitions(dated_df, self._FETCH, aggregate_fetches)
        with computed_once(fetches_df):
            existing_df = self._fetches.read_partitions(fetches_df)
            new_fetches_df = fetches_df.join(
                existing_df, list(self._FETCH), "left_anti"
            )
            count_dfs = [
                fetches_df.groupBy("day", "variable").agg(
                    F.sum("copies").alias("delivered_rows")
                ),
                new_fetches_df.groupBy("day", "variable").agg(
                    F.count("*").alias("distinct_rows"),
                    F.count_if("missing").alias("missing_rows"),
                ),
            ]
            # Write the counts first: they depend on the fetch history from before this batch.
            self._counts.merge(union_tables(count_dfs).na.fill(0), batch_id)
            self._fetches.append(new_fetches_df, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("day", "variable").agg(
            *[F.sum(c).alias(c) for c in self._COUNTS]
        )
