"""Persistent table holding the latest value of each time series point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.operators.skew import apply_in_sized_partitions
from panelwright.panel.series import POINT_KEY, SERIES_KEY, current_value
from panelwright.sources.stored_table import StoredTable
from panelwright.sources.tables import SCHEMAS


class ObservationStore:
    """Store with idempotent, order-independent upserts: older fetches never overwrite newer ones.

    A withdrawn point remains as a null-valued tombstone, so a late-arriving fetch can't restore it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{SCHEMAS['observations']}, first_fetched_at timestamp"
        self._table = StoredTable(spark, folder, schema, _get_latest_observations)

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert one batch atomically. An interrupted merge leaves the table unchanged."""
        self._table.merge(batch_df.withColumn("first_fetched_at", F.col("fetched_at")))

    def backfill(self, history_df: DataFrame, num_batches: int = 2) -> None:
        """Merge historical data in equal `fetched_at` intervals, committing one at a time."""
        micros = F.unix_micros("fetched_at")
        min_ts, max_ts = history_df.agg(F.min(micros), F.max(micros)).first()
        if min_ts is None:
            return
        step = (max_ts - min_ts) // num_batches + 1
        for start in range(min_ts, max_ts + 1, step):
            earliest, latest = (
                F.timestamp_micros(F.lit(ts)) for ts in (start, start + step - 1)
            )
            self.merge(history_df.filter(F.col("fetched_at").between(earliest, latest)))

    def compact(self) -> None:
        """Rewrite the full table so that batches no longer need to be merged on read."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return one row per point: its latest `value` and `fetched_at`, and `first_fetched_at`."""
        return self._table.read()


def _get_latest_observations(rows: DataFrame) -> DataFrame:
    def aggregate_latest(df: DataFrame, *, bounded: bool) -> DataFrame:
        return df.groupBy(*POINT_KEY).agg(
            current_value().alias("value"),
            F.max("fetched_at").alias("fetched_at"),
            F.min("first_fetched_at").alias("first_fetched_at"),
        )

    # Partition by series key, since co-locating the points of a series improves compression.
    return apply_in_sized_partitions(rows, SERIES_KEY, aggregate_latest)
