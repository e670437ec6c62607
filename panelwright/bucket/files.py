"""Split a bucket's CSV files into record blocks that tasks can process independently."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.csv_text import split_fields
from panelwright.operators.skew import estimated_bytes, task_count
from panelwright.sources.csv_ranges import (
    BYTES_PER_RANGE,
    split_files,
    read_record_batches,
)
from panelwright.sources.literals import literal_table
from panelwright.sources.object_folder import list_objects, decompress_objects
from panelwright.sources.workspace import materialise

STATISTICS_SUFFIX = "_stats.csv"
CELLS_PER_BLOCK = 20_000
RANGES_PER_CORE = 16
MAX_BODY_BYTES = 2**31

_FILE_COLUMNS = ("object_key", "size_bytes", "modified_at")
_BLOCK_COLUMNS = (*_FILE_COLUMNS, "header", "first_row", "records")
_TYPICAL_CELL_BYTES = 8


def is_csv_key(key: Column) -> Column:
    """Return true if the key contains `.csv` anywhere and is not a statistics file."""
    return key.contains(".csv") & ~key.endswith(STATISTICS_SUFFIX)


@dataclass(frozen=True)
class _FileContents:
    parts: DataFrame
    unreadable: DataFrame
    evenly_read: bool


class Bucket:
    """A collection of CSV files backed by an object table or a directory.

    `files` holds the metadata: `object_key`, `size_bytes` and `modified_at`. Files are opened
    lazily, only when their contents are needed.
    """

    def __init__(
        self, files: DataFrame, open_files: Callable[[], _FileContents]
    ) -> None:
        self.files = files
        self._open_files = open_files

    @classmethod
    def from_table(cls, objects: DataFrame) -> Bucket:
        """Create a bucket from a DataFrame with `object_key`, `modified_at` and `body`."""
        spark = objects.sparkSession
        csv_objects = objects.filter(is_csv_key(F.col("object_key"))).withColumn(
            "size_bytes", F.octet_length("body").cast("bigint")
        )
        cores = spark.sparkContext.defaultParallelism
        is_large = estimated_bytes(objects) >= cores * MAX_BODY_BYTES
        is_balanced = is_large and objects.rdd.getNumPartitions() > cores
        empty_unreadable = literal_table(
            spark, [], "object_key string, modified_at timestamp, reason string"
        )
        parts = csv_objects.select(*_FILE_COLUMNS, "body")
        return cls(
            csv_objects.select(*_FILE_COLUMNS),
            lambda: _FileContents(parts, empty_unreadable, is_balanced),
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, root: str, *, range_bytes: int = BYTES_PER_RANGE
    ) -> Bucket:
        """Create a bucket from all CSV files under `root`."""
        return cls.from_objects(list_objects(spark, root), range_bytes=range_bytes)

    @classmethod
    def from_objects(
        cls, objects: DataFrame, *, range_bytes: int = BYTES_PER_RANGE
    ) -> Bucket:
        """Create a bucket from an object listing, splitting files over `range_bytes` across tasks.

        Compressed files are detected by extension and decompressed.
        """
        csv_objects = objects.filter(is_csv_key(F.col("object_key")))

        def open_files() -> _FileContents:
            files = decompress_objects(csv_objects)
            error = F.col("damage")
            readable_files = files.filter(error.isNull()).drop("damage")
            corrupt_files = files.filter(error.isNotNull())
            total_bytes = readable_files.agg(F.zeroifnull(F.sum("size_bytes"))).first()[
                0
            ]
            cores = objects.sparkSession.sparkContext.defaultParallelism
            return _FileContents(
                split_files(readable_files, range_bytes),
                corrupt_files.select(
                    "object_key", "modified_at", error.alias("reason")
                ),
                total_bytes >= cores * RANGES_PER_CORE * range_bytes,
            )

        return cls(csv_objects.select(*_FILE_COLUMNS), open_files)

    @property
    def parts(self) -> DataFrame:
        """Contents of the readable files, as a `body`, object byte ranges or materialised blocks."""
        return self._contents.parts

    @property
    def unreadable(self) -> DataFrame:
        """The `object_key`, `modified_at` and `reason` of each file that failed to decompress."""
        return self._contents.unreadable

    def changed(self, **overrides: DataFrame | bool) -> Bucket:
        """Return a copy of the bucket with `parts` or `evenly_read` replaced.

        `evenly_read` means the input is large enough that no part can exceed one core's share.
        """
        return Bucket(self.files, lambda: replace(self._contents, **overrides))

    def read_once(self) -> Bucket:
        """Eagerly read and split the files, materialising the blocks for reuse."""
        shape = {"row_count": F.size("records"), "column_count": F.size("header")}
        return self.changed(
            parts=materialise(self._blocks().withColumns(shape), "csv-blocks")
        )

    def part_cells(self) -> Column:
        """Estimate the number of cells in each part."""
        if "records" in self.parts.columns:
            return F.col("row_count") * F.col("column_count")
        has_body = "body" in self.parts.columns
        part_bytes = F.col("size_bytes") if has_body else F.col("end") - F.col("start")
        return part_bytes / _TYPICAL_CELL_BYTES

    def records(self) -> DataFrame:
        """Return one row per batch of data `records`, with at least one per readable file.

        Each batch has the file's `header` and its own `first_row`, `row_count` and `column_count`.
        """
        if "records" in self.parts.columns:
            return self.parts
        shape = {"row_count": F.size("records"), "column_count": F.size("header")}
        return (
            read_record_batches(self.parts).select(*_BLOCK_COLUMNS).withColumns(shape)
        )

    def blocks(self, *, by_file: bool = False) -> DataFrame:
        """Return record blocks of about `CELLS_PER_BLOCK` cells, balanced across partitions.

        With `by_file`, blocks are partitioned by file, so grouping by file needs no extra shuffle.
        Otherwise they are repartitioned only if the input isn't already balanced.
        """
        blocks = self._blocks()
        num_partitions = task_count(blocks.sparkSession)
        if by_file:
            return blocks.repartition(num_partitions, "object_key")
        if self._contents.evenly_read:
            return blocks
        return blocks.repartition(num_partitions, "object_key", "first_row")

    @cached_property
    def _contents(self) -> _FileContents:
        return self._open_files()

    def _blocks(self) -> DataFrame:
        rows_per_block = F.ceil(
            CELLS_PER_BLOCK / F.greatest(F.size("header"), F.lit(1))
        ).cast("int")
        offsets = F.sequence(
            F.lit(0), F.greatest(F.size("records") - 1, F.lit(0)), rows_per_block
        )
        # Slice before exploding to avoid copying all of a file's records into each of its blocks.
        slices = F.transform(
            offsets, lambda offset: F.slice("records", offset + 1, rows_per_block)
        )
        return (
            self.records()
            .select(
                *_FILE_COLUMNS,
                "header",
                "first_row",
                F.posexplode(slices).alias("run", "records"),
            )
            .withColumn("first_row", F.col("first_row") + F.col("run") * rows_per_block)
            .select(*_BLOCK_COLUMNS)
        )


def explode_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per record, with its `row_index` in the file and its `fields`."""
    rows = F.posexplode(F.transform("records", split_fields)).alias("place", "fields")
    return (
        blocks.select(*blocks.drop("records").columns, rows)
        .withColumn("row_index", F.col("first_row") + F.col("place"))
        .drop("first_row", "place")
    )
