"""Input table schemas and readers. Each table is a `<name>.parquet` file or directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.sources.versions import escape_glob

_PANEL_COLUMNS = (
    "year int, state string, population bigint, income double, age double, crime bigint, "
    "state_abbreviation string"
)

SCHEMAS = {
    "observations": (
        "place_id string, variable string, date string, value double, fetched_at timestamp"
    ),
    "places": "place_id string, place_type string, parent_id string",
    "place_properties": "place_id string, property string, position int, value string",
    "state_codes": "name string, code string",
    "state_years": f"row_id bigint, {_PANEL_COLUMNS}",
    "state_year_updates": f"update_id bigint, received_at timestamp, {_PANEL_COLUMNS}",
    "bucket_objects": "object_key string, modified_at timestamp, body string",
}

BYTES_PER_BATCH = 64 * 2**30

# By default, the file source ignores files over a week older than the latest file it has seen.
UNLIMITED_FILE_AGE = "100000d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, falling back to schema inference."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a fingerprint that changes when a file under `paths` is added, removed or rewritten.

    Hashes paths, sizes and modification times without opening files or collecting the listing.
    """
    if not paths:
        return ""
    files_df = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    metadata_hash = F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    return files_df.agg(F.concat_ws("-", F.count("*"), metadata_hash)).first()[0]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream with size-limited micro-batches."""
    # The file source treats a plain path as a directory; a glob can also match a single file.
    pattern = table_path(escape_glob(data_dir), "{" + name + "}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("maxFileAge", UNLIMITED_FILE_AGE)
        .parquet(pattern)
    )
