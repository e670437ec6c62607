"""Parse and validate the records of the panel CSV files in a bucket."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.bucket.files import Bucket, explode_records
from panelwright.functions.csv_text import as_number, as_whole_number, null_if_missing
from panelwright.functions.numbers import finite

PANEL_TYPES = {
    "year": "int",
    "state": "string",
    "population": "bigint",
    "income": "double",
    "age": "double",
    "crime": "bigint",
    "state_abbreviation": "string",
}
OPTIONAL_COLUMNS = ("state_abbreviation",)


def checked_records(bucket: Bucket) -> DataFrame:
    """Return all panel file records with typed values and a rejection `reason` if invalid.

    A panel file has every required column in its header, in any order or case. Duplicate names
    resolve to the first occurrence and extra columns are ignored. Missing cells are valid nulls.
    """
    typed_columns = [
        _cast_cell(F.col(f"{name}_cell"), data_type).alias(name)
        for name, data_type in PANEL_TYPES.items()
    ]
    cast_failures = [
        F.when(F.col(f"{name}_cell").isNotNull() & F.col(name).isNull(), name)
        for name, data_type in PANEL_TYPES.items()
        if data_type != "string"
    ]
    field_count_matches = F.col("fits_header")
    reason = F.when(~field_count_matches, "field_count").when(
        F.isnotnull("bad_column"), "bad_number"
    )
    # Emit the values from a generator so that a pushed-down filter on `reason` can't reparse them.
    return (
        _extract_panel_cells(bucket)
        .select("*", F.inline(F.array(F.struct(*typed_columns))))
        .withColumn(
            "bad_column", F.when(field_count_matches, F.coalesce(*cast_failures))
        )
        .withColumn("reason", reason)
        .select(
            "object_key",
            "row_index",
            "field_count",
            "reason",
            "bad_column",
            *PANEL_TYPES,
        )
    )


def select_valid_rows(records: DataFrame) -> DataFrame:
    """Return the records that passed validation as panel rows."""
    return records.filter(F.col("reason").isNull()).select("object_key", *PANEL_TYPES)


def rejected(records: DataFrame) -> DataFrame:
    """Return the source location and rejection reason of each invalid record."""
    return records.filter(F.col("reason").isNotNull()).drop(*PANEL_TYPES)


def _extract_panel_cells(bucket: Bucket) -> DataFrame:
    """Return one row per panel file record, with each panel column's raw text as `<name>_cell`."""
    lowercase_names = F.transform(
        "header", lambda name: F.translate(name, ascii_uppercase, ascii_lowercase)
    )
    positions = {
        f"{name}_at": F.array_position("names", name).cast("int") - 1
        for name in PANEL_TYPES
    }
    required_positions = [
        f"{name}_at" for name in PANEL_TYPES if name not in OPTIONAL_COLUMNS
    ]
    # Null out the records of non-panel files. A filter would be pushed down and reparse the text.
    blocks = (
        bucket.blocks()
        .withColumn("names", lowercase_names)
        .withColumns(positions)
        .withColumn(
            "records", F.when(F.least(*required_positions) >= 0, F.col("records"))
        )
    )
    return explode_records(blocks).select(
        "object_key",
        "row_index",
        F.size("fields").alias("field_count"),
        (F.size("fields") == F.size("header")).alias("fits_header"),
        *[
            null_if_missing(F.get("fields", f"{name}_at")).alias(f"{name}_cell")
            for name in PANEL_TYPES
        ],
    )


def _cast_cell(cell: Column, data_type: str) -> Column:
    if data_type == "string":
        return cell
    return (
        finite(as_number(cell))
        if data_type == "double"
        else as_whole_number(cell).try_cast(data_type)
    )
