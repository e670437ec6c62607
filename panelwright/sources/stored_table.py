"""An append-only Parquet table that remains readable if a batch write is interrupted."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwright.operators.skew import estimated_bytes
from panelwright.sources.literals import literal_table
from panelwright.sources.versions import Version, VersionedFolder

MAX_PARTS = 16
# Skip partition pruning or the sort column filter if a lookup has more distinct values than this.
MAX_LOOKUP_VALUES = 1000

_PARTITION = "partition"


class StoredTable:
    """Stores each batch as a separate part, so append cost is independent of table size.

    `combine` reduces rows to one per key and is applied across parts (merge-on-read). Its result
    must not depend on how the rows were batched. By default, all rows are retained.
    Recent parts are compacted when the part count exceeds `max_parts`.

    Each part is partitioned by `partition_by`, a non-null numeric or date column, and its files are
    sorted by `sort_by`. This lets lookups prune partitions and skip Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        *,
        max_parts: int = MAX_PARTS,
        partition_by: str | None = None,
        sort_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._schema = schema
        self._combine = combine
        self._max_parts = max_parts
        self._partition_by = partition_by
        self._sort_by = sort_by

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to the keys in `matching`."""
        parts = self._parts()
        df = self._scan(parts, _collect_lookup_values(matching, self._partition_by))
        if (sort_values := _collect_lookup_values(matching, self._sort_by)) is not None:
            df = df.filter(F.col(self._sort_by).isin(sort_values))
        if matching is not None:
            # Each key has at most one row per part, so the join is not skewed.
            df = df.join(matching, matching.columns, "left_semi")
        return self._combine(df) if len(parts) > 1 else df

    def read_partitions(self, rows: DataFrame) -> DataFrame:
        """Read the partitions referenced by `rows`. The result may include other partitions."""
        return self._combine(
            self._scan(self._parts(), _collect_lookup_values(rows, self._partition_by))
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._folder.current() is not None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch or a later one has been committed."""
        return any(
            part.tags.get("batch", -1) >= batch_id for part in self._folder.finished()
        )

    def merge(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Combine rows with duplicate keys and append the result."""
        self.append(self._combine(rows), batch_id)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows that are already unique by key, skipping previously committed batches."""
        if batch_id is not None and self.has_batch(batch_id):
            return
        self._write(rows, **({} if batch_id is None else {"batch": batch_id}))
        if len(parts := self._parts()) > self._max_parts:
            # Compact from the oldest part that is no larger than all later parts combined,
            # so large parts are rarely rewritten.
            sizes = [estimated_bytes(self._scan([part])) for part in parts]
            start_indices = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            self._fold(parts[next(start_indices, -2) :])

    def compact(self) -> None:
        """Compact all parts into one, so reads become a plain scan without a shuffle."""
        if len(parts := self._parts()) > 1:
            self._fold(parts)

    def _fold(self, parts: Sequence[Version]) -> None:
        first_version = parts[0].tags.get("since", parts[0].number)
        self._write(
            self._combine(self._scan(parts)),
            **{**parts[-1].tags, "since": first_version},
        )

    def _write(self, rows: DataFrame, **tags: int) -> None:
        rows = rows.to(StructType.fromDDL(self._schema))
        partition_cols = []
        if self._partition_by:
            partition_cols = [_PARTITION]
            rows = rows.withColumn(_PARTITION, F.col(self._partition_by))
            rows = rows.hint("rebalance", _PARTITION)
        if self._sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, self._sort_by)
        with self._folder.new_version(keep=self._parts(), **tags) as version:
            rows.write.partitionBy(partition_cols).parquet(version.path)

    def _parts(self) -> list[Version]:
        """Return the committed versions not superseded by compaction, oldest first."""
        parts: list[Version] = []
        for version in self._folder.finished():
            if not parts or version.number < parts[-1].tags.get(
                "since", parts[-1].number
            ):
                parts.append(version)
        return parts[::-1]

    def _scan(
        self, parts: Sequence[Version], partitions: list | None = None
    ) -> DataFrame:
        paths = [part.path for part in parts]
        if partitions is not None:
            pattern = f"{_PARTITION}={{{','.join(map(str, partitions))}}}"
            paths = [
                f"{p}/{name}"
                for p in paths
                for name in self._folder.entries(p, pattern)
            ]
        if not paths:
            return literal_table(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )


def _collect_lookup_values(rows: DataFrame | None, column: str | None) -> list | None:
    if rows is None or column not in rows.columns:
        return None
    values = [
        value for (value,) in rows.select(column).distinct().take(MAX_LOOKUP_VALUES + 1)
    ]
    return values if len(values) <= MAX_LOOKUP_VALUES else None
