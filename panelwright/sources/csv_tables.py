"""Read and write tables as RFC 4180 CSV with a header row."""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwright.functions.csv_text import (
    as_integer,
    as_number,
    is_boolean,
    split_values,
)
from panelwright.operators.missing import replace_nan_with_null
from panelwright.operators.reshape import union_tables
from panelwright.operators.schema import SchemaError
from panelwright.sources.archives import is_compressed
from panelwright.sources.csv_ranges import (
    BYTES_PER_RANGE,
    split_files,
    read_record_batches,
)
from panelwright.sources.object_folder import read_source_objects, decompress_objects
from panelwright.sources.versions import Version, VersionedFolder
from panelwright.sources.workspace import materialise

# Multiline CSV isn't splittable, so cap the file size to limit how much one task has to read.
ROWS_PER_FILE = 1_000_000

# Parsers for type inference, narrowest type first. Each returns null if the cell doesn't parse.
_TYPE_PARSERS = (
    lambda cell: as_integer(cell).try_cast("int"),
    as_integer,
    as_number,
    lambda cell: F.when(is_boolean(cell), cell.try_cast("boolean")),
    lambda cell: cell,
)

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An explicit line separator stops the parser from normalising line endings inside fields.
_OUTPUT_CSV_OPTIONS = _CSV_OPTIONS | {"lineSep": "\n"}


def write_csv(df: DataFrame, path: str) -> Version:
    """Overwrite a folder's CSV output. Null and NaN become empty fields, empty strings `""`."""
    with VersionedFolder(df.sparkSession, path).new_version() as version:
        writer = replace_nan_with_null(df).write.options(
            **_OUTPUT_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
        )
        writer.csv(version.path)
    return version


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the latest `write_csv` output, failing if a header or value doesn't match the schema."""
    return spark.read.options(**_OUTPUT_CSV_OPTIONS).csv(
        VersionedFolder(spark, path).require().path,
        schema=schema,
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
        # Empty fields are null with any `nullValue`. A unique sentinel keeps `""` an empty string.
        nullValue=uuid.uuid4().hex,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    infer_types: bool = True,
    range_bytes: int = BYTES_PER_RANGE,
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, from any producer.

    Quoted text is preserved, and an unquoted empty field is null. Types are inferred from all rows
    unless `infer_types` is false. Partition directories such as `year=2019` add columns. Files may
    be compressed, and those larger than `range_bytes` are split across tasks. The text is parsed
    once and materialised. Raises `SchemaError` identifying a corrupt file, a header that differs
    from the first, or a record with the wrong number of fields.
    """
    batches_df = _load_record_batches(spark, path, range_bytes)
    header_row = batches_df.select("header").filter(F.size("header") > 0).first()
    if header_row is None:
        raise SchemaError(f"{path} holds no CSV header")
    num_columns = len(header_row.header)
    records = F.posexplode_outer("records").alias("place", "record")
    header_mismatch = (F.size("header") > 0) & (
        F.col("header") != F.lit(header_row.header)
    )
    records_df = (
        batches_df.withColumn("other_header", header_mismatch)
        .select("object_key", "folder_values", "other_header", "first_row", records)
        .withColumn("values", split_values(F.col("record")))
    )
    record_number = F.col("first_row") + F.col("place") + 1
    field_count_error = F.format_string(
        f"record %d has %d fields, not {num_columns}", record_number, F.size("values")
    )
    error = F.when(
        F.col("other_header"), "the header does not conform to that of the other files"
    )
    error = error.when(
        F.col("record").isNotNull() & (F.size("values") != num_columns),
        field_count_error,
    )

    positional_names = [f"_{index}" for index in range(num_columns)]
    parsed_df = records_df.select(
        *[
            F.get("values", index).alias(name)
            for index, name in enumerate(positional_names)
        ],
        "folder_values.*",
        F.concat(F.lit("/"), "object_key", F.lit(": "), error).alias("_fault"),
        F.col("record").isNotNull().alias("_is_record"),
    )
    materialised_df = materialise(parsed_df, "csv-text")
    if message := materialised_df.agg(F.min("_fault")).first()[0]:
        raise SchemaError(message)
    raw_df = materialised_df.filter("_is_record").drop("_fault", "_is_record")
    typed_df = _with_inferred_types(raw_df, positional_names) if infer_types else raw_df
    return typed_df.toDF(
        *_normalise_column_names(header_row.header, raw_df.columns[num_columns:])
    )


def _load_record_batches(spark: SparkSession, path: str, range_bytes: int) -> DataFrame:
    """Read small uncompressed files directly with Spark, and all other files in byte ranges."""
    files_df = read_source_objects(spark, path)
    can_read_directly = (F.col("size_bytes") <= range_bytes) & ~is_compressed(
        F.col("object_key")
    )
    body = F.make_valid_utf8(F.col("content").cast("string"))
    split_dfs = [files_df.filter(can_read_directly).withColumn("body", body)]
    remaining_df = files_df.filter(~can_read_directly).drop("content")
    if not remaining_df.isEmpty():
        decompressed_df = decompress_objects(remaining_df)
        if corrupt_file := decompressed_df.filter(F.col("damage").isNotNull()).first():
            raise SchemaError(f"/{corrupt_file.object_key}: {corrupt_file.damage}")
        split_dfs.insert(0, split_files(decompressed_df, range_bytes))
    columns = ("object_key", "folder_values", "header", "first_row", "records")
    return union_tables([read_record_batches(df).select(*columns) for df in split_dfs])


def _with_inferred_types(df: DataFrame, columns: list[str]) -> DataFrame:
    def check_types(cell: Column) -> Column:
        return F.array(
            *[F.count(parse(cell)) == F.count(cell) for parse in _TYPE_PARSERS]
        )

    matches = df.agg(
        *[check_types(F.col(name)).alias(name) for name in columns]
    ).first()
    return df.withColumns(
        {c: _TYPE_PARSERS[matches[c].index(True)](F.col(c)) for c in columns}
    )


def _normalise_column_names(
    header: list[str], partition_columns: list[str]
) -> list[str]:
    """Replace blank names with `_c<index>` and suffix duplicates with the index, as Spark does."""
    name_counts = Counter(name.lower() for name in (*header, *partition_columns))
    data_columns = [
        (
            f"_c{index}"
            if not name
            else f"{name}{index}" if name_counts[name.lower()] > 1 else name
        )
        for index, name in enumerate(header)
    ]
    return [*data_columns, *partition_columns]
