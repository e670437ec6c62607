"""List, read and write files on executors, treating a folder or bucket as a flat object store.

Spark's file sources are unsuitable here: they skip empty files and names that start with `_` or
`.`, collect the whole listing on the driver, and generate their own output file names. Tasks use
Arrow's file systems instead: local or mounted paths, HDFS, S3, GCS and Azure.

Each object is represented by a row with `root`, `object_key` and `size_bytes`.
"""

from __future__ import annotations

import os
import posixpath
import sys
from collections.abc import Callable, Iterator
from itertools import islice
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelwright.operators.reshape import union_tables
from panelwright.operators.schema import named
from panelwright.operators.skew import task_count
from panelwright.sources.archives import (
    CorruptFileError,
    is_compressed,
    iter_decompressed_chunks,
)
from panelwright.sources.workspace import checkpoint, work_folder

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_KEY_BYTES = 1024
MAX_NAME_BYTES = 255
ENTRIES_PER_BATCH = 10_000

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_OBJECT_STORES = ("s3", "gs", "abfs", "abfss")
_RANGE_COLUMNS = ["root", "object_key", "start", "end"]

Batches = Iterator[pa.RecordBatch]


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list every file under the root, with its `modified_at` timestamp.

    Traversal is breadth-first, and the folders at each level are listed in parallel.
    """
    uri = _folder_uri(spark, root)

    def list_folders(batches: Batches) -> Batches:
        storage = _StorageClient()
        for batch in batches:
            for folder in batch["object_key"].to_pylist():
                yield from storage.entries(uri, folder)

    schema = (
        "object_key string, size_bytes bigint, modified_at timestamp, is_folder boolean"
    )
    # Avoid `literal_table`: Spark would estimate derived DataFrames as small and broadcast them.
    folders_df = spark.createDataFrame([("",)], "object_key string")
    level_dfs = []
    while True:
        level_dfs.append(checkpoint(folders_df.mapInArrow(list_folders, schema)))
        folders_df = level_dfs[-1].where("is_folder").select("object_key")
        if folders_df.isEmpty():
            files_df = (
                union_tables(level_dfs).where(~F.col("is_folder")).drop("is_folder")
            )
            return files_df.withColumn("root", F.lit(uri))
        folders_df = _repartition_evenly(folders_df)


def read_source_objects(spark: SparkSession, path: str) -> DataFrame:
    """Return the files that Spark's built-in sources would read for a path, as object rows.

    Spark loads `content` only where it is used. `folder_values` is a struct of the partition
    columns discovered from directories such as `year=2019`.
    """
    uri = urlsplit(_arrow_uri(spark, path))
    files_df = spark.read.format("binaryFile").load(path)
    partition_columns = files_df.drop(
        "path", "modificationTime", "length", "content"
    ).columns
    return files_df.select(
        F.lit(f"{uri.scheme}://{uri.netloc}/").alias("root"),
        F.regexp_replace("path", "^[^:/]+:(//[^/]*)?/", "").alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.struct(*map(named, partition_columns)).alias("folder_values"),
        "content",
    )


def read_ranges(ranges_df: DataFrame) -> DataFrame:
    """Add `content`: an object's bytes from offset `start` (inclusive) to `end` (exclusive)."""
    return scan_ranges(ranges_df, lambda content, start: (content,), "content binary")


def scan_ranges(
    ranges_df: DataFrame, scan: Callable[[bytes, int], tuple], columns_ddl: str
) -> DataFrame:
    """Run `scan(content, start)` on each range in Python, adding the columns in `columns_ddl`."""
    added_schema = StructType.fromDDL(columns_ddl)
    arrow_schema = to_arrow_schema(added_schema)

    def scan_batches(batches: Batches) -> Batches:
        storage = _StorageClient()
        for batch in batches:
            for index, byte_range in enumerate(
                batch.select(_RANGE_COLUMNS).to_pylist()
            ):
                row = batch.take([index])
                values = scan(storage.read(*byte_range.values()), byte_range["start"])
                for field, value in zip(arrow_schema, values, strict=True):
                    row = row.append_column(field, pa.array([value], field.type))
                yield row

    schema = StructType([*ranges_df.schema, *added_schema])
    return _repartition_evenly(ranges_df).mapInArrow(scan_batches, schema)


def write_objects(
    objects_df: DataFrame, root: str, *, may_create: Column | bool = True
) -> DataFrame:
    """Write each `body` to the file `object_key`, and return the written rows as objects.

    Rows where `may_create` is false only overwrite existing files. Writes are idempotent, so task
    retries are safe. A key rejected by `is_valid_object_key` fails the job to prevent path
    traversal outside the root.
    """
    uri = _arrow_uri(objects_df.sparkSession, root)

    def write_batches(batches: Batches) -> Batches:
        storage = _StorageClient()
        for batch in batches:
            keys, create_flags = (
                batch["object_key"].to_pylist(),
                batch["may_create"].to_pylist(),
            )
            write_mask = [
                can_create or storage.exists(uri, k)
                for k, can_create in zip(keys, create_flags, strict=True)
            ]
            batch = batch.filter(pa.array(write_mask, pa.bool_()))
            for key, body in zip(
                batch["object_key"].to_pylist(), batch["body"], strict=True
            ):
                with storage.create(uri, key) as file:
                    file.write(body.as_buffer())
            yield batch.drop_columns(["body", "may_create"])

    key = F.col("object_key")
    invalid_key_error = F.raise_error(
        F.concat(F.lit("not a path below the root: "), key)
    )
    is_valid_key = is_valid_object_key(objects_df.sparkSession, key, root)
    validated_df = objects_df.withColumns(
        {
            "root": F.lit(uri),
            "object_key": F.when(is_valid_key, key).otherwise(invalid_key_error),
            "size_bytes": F.octet_length("body").cast("bigint"),
            "may_create": F.lit(may_create),
        }
    )
    return checkpoint(
        validated_df.mapInArrow(
            write_batches, validated_df.drop("body", "may_create").schema
        )
    )


def decompress_objects(objects_df: DataFrame) -> DataFrame:
    """Point each compressed object at a decompressed copy in shared storage, for range reads.

    Adds a `damage` column with the error message if decompression fails, or null otherwise.
    """
    needs_decompression = is_compressed(F.col("object_key"))
    objects_df = objects_df.withColumn("damage", F.lit(None).cast("string"))
    if objects_df.where(needs_decompression).isEmpty():
        return objects_df
    staging_root = _arrow_uri(
        objects_df.sparkSession, work_folder(objects_df.sparkSession, "unpacked")
    )

    def decompress_batches(batches: Batches) -> Batches:
        storage = _StorageClient()
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                row.update(storage.unpack(row["root"], row["object_key"], staging_root))
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    decompressed_df = _repartition_evenly(
        objects_df.where(needs_decompression)
    ).mapInArrow(decompress_batches, objects_df.schema)
    return objects_df.where(~needs_decompression).unionByName(
        checkpoint(decompressed_df)
    )


def is_valid_object_key(spark: SparkSession, key: Column, root: str) -> Column:
    """Return whether the key stays under the root and is a valid path on the root's file system."""
    is_object_store = urlsplit(_arrow_uri(spark, root)).scheme in _OBJECT_STORES
    max_segment_bytes = MAX_KEY_BYTES if is_object_store else MAX_NAME_BYTES

    def is_valid_segment(segment: Column) -> Column:
        return ~segment.isin("", ".", "..") & (
            F.octet_length(segment) <= max_segment_bytes
        )

    return (
        F.forall(F.split(key, "/"), is_valid_segment)
        & ~key.contains("\0")
        & (F.octet_length(key) <= MAX_KEY_BYTES)
    )


class _StorageClient:
    """Per-task storage client that caches one file system connection per root."""

    def __init__(self) -> None:
        self._roots: dict[str, tuple[fs.FileSystem, str]] = {}

    def is_folder(self, root: str) -> bool:
        filesystem, path = self._locate(root, "")
        return filesystem.get_file_info(path).type == fs.FileType.Directory

    def exists(self, root: str, key: str) -> bool:
        filesystem, path = self._locate(root, key)
        return filesystem.get_file_info(path).is_file

    def entries(self, root: str, folder: str) -> Batches:
        filesystem, path = self._locate(root, folder)
        if filesystem.type_name == "local":
            listing = (
                filesystem.get_file_info(entry.path) for entry in os.scandir(path)
            )
        else:
            # Arrow doesn't support paginated listing.
            listing = filesystem.get_file_info(fs.FileSelector(path))
        valid_entries = (
            entry
            for entry in listing
            if entry.is_file or entry.type == fs.FileType.Directory
        )
        while batch := list(islice(valid_entries, ENTRIES_PER_BATCH)):
            keys = [posixpath.join(folder, entry.base_name) for entry in batch]
            yield pa.record_batch(
                {
                    "object_key": pa.array(keys, pa.string()),
                    "size_bytes": pa.array([entry.size for entry in batch], pa.int64()),
                    "modified_at": pa.array(
                        [e.mtime for e in batch], pa.timestamp("us", "UTC")
                    ),
                    "is_folder": pa.array(
                        [not entry.is_file for entry in batch], pa.bool_()
                    ),
                }
            )

    def open(self, root: str, key: str) -> pa.NativeFile:
        filesystem, path = self._locate(root, key)
        return filesystem.open_input_file(path)

    def read(self, root: str, key: str, start: int, end: int) -> bytes:
        with self.open(root, key) as file:
            return file.read_at(end - start, start)

    def create(self, root: str, key: str) -> pa.NativeFile:
        filesystem, path = self._locate(root, key)
        if filesystem.type_name == "local":
            filesystem.create_dir(posixpath.dirname(path))
        return filesystem.open_output_stream(path, compression=None)

    def unpack(self, root: str, key: str, staging_root: str) -> dict[str, object]:
        try:
            with self.open(root, key) as source, self.create(
                staging_root, key
            ) as target:
                target.writelines(iter_decompressed_chunks(key, source))
                return {"root": staging_root, "size_bytes": target.tell()}
        except CorruptFileError as error:
            return {"damage": str(error)}

    def _locate(self, root: str, key: str) -> tuple[fs.FileSystem, str]:
        if root not in self._roots:
            self._roots[root] = fs.FileSystem.from_uri(root)
        filesystem, base_path = self._roots[root]
        return filesystem, posixpath.join(base_path, key)


def _repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition evenly across tasks: the rows are tiny, but each one requires opening a file."""
    return df.repartition(task_count(df.sparkSession))


def _folder_uri(spark: SparkSession, root: str) -> str:
    uri = _arrow_uri(spark, root)
    if not _StorageClient().is_folder(uri):
        raise FileNotFoundError(f"no folder {root}")
    return uri


def _arrow_uri(spark: SparkSession, root: str) -> str:
    """Resolve the root as Spark would, against the cluster's default file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(root))
    uri = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    )
    scheme = _ARROW_SCHEMES.get(uri.getScheme(), uri.getScheme())
    return f"{scheme}://{uri.getAuthority() or ''}{quote(uri.getPath())}"
