"""Base class and caching and deduplication helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Arbitrarily late data is accepted, so no watermark evicts state and it must be stored off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class FeedJob(ABC):
    """Base class for streaming jobs that store their checkpoint, state and tables in one directory.

    A job restarted with the same directory resumes from its checkpoint. Spark replays the
    in-flight micro-batch, and tables that have already committed it skip the write.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.folder = job_dir

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the rows passed to `store` in each micro-batch."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed micro-batch."""

    def start(
        self, stream_df: DataFrame, *, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. `1 minute`), else `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .foreachBatch(self.store)
        )
        with _apply_default_settings(stream_df.sparkSession, _STATE_SETTINGS):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


@contextmanager
def computed_once(batch_df: DataFrame) -> Iterator[None]:
    """Eagerly cache a micro-batch for reuse, which also provides size statistics for joins.

    Streaming state advances only when the batch is evaluated, so this must run even if the tables
    skip the write.
    """
    batch_df.persist().count()
    try:
        yield
    finally:
        batch_df.unpersist()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. A row is new if all its occurrences share one batch timestamp.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(is_new.alias("_new"))
        .filter("_new")
        .drop("_new")
    )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
