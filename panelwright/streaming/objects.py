"""Streaming job that profiles new objects in a bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.bucket.files import Bucket, is_csv_key
from panelwright.bucket.profile import summarise_files
from panelwright.sources.object_folder import list_objects
from panelwright.sources.stored_table import StoredTable
from panelwright.sources.workspace import checkpoint
from panelwright.streaming.feed import FeedJob

_PROFILE_SCHEMA = (
    "object_key string, modified_at timestamp, row_count bigint, column_count int, "
    "null_cells bigint, rows_with_nulls bigint"
)


class FileProfiler(FeedJob):
    """Profiles each CSV file once on arrival, appending its row, column and null counts to a table.

    The input is a table of objects with a `body` column. For a directory, call `look_at` instead.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self._profiles = StoredTable(spark, f"{job_dir}/profiles", _PROFILE_SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._profiles.append(summarise_files(Bucket.from_table(batch_df)), batch_id)

    def look_at(self, root: str) -> DataFrame:
        """Profile unprocessed files under `root` and return those that are unreadable.

        Covers the same object keys as a full directory profile. Plain files must be complete on
        arrival, since later changes are not detected. Unreadable files are retried on the next call.
        """
        csv_objects_df = list_objects(self.spark, root).filter(
            is_csv_key(F.col("object_key"))
        )
        new_objects_df = checkpoint(
            csv_objects_df.join(self.result(), "object_key", "left_anti")
        )
        bucket = Bucket.from_objects(new_objects_df)
        if not bucket.parts.isEmpty():
            self._profiles.append(summarise_files(bucket).na.drop(subset=["row_count"]))
        return bucket.unreadable

    def result(self) -> DataFrame:
        return self._profiles.read()
