"""Read and write the panels passed between jobs, as tables or CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwright.functions.csv_text import (
    as_integer,
    as_number,
    as_whole_number,
    is_number,
    null_if_missing,
)
from panelwright.functions.numbers import as_double, finite, nan_to_null
from panelwright.operators.ordered import with_row_number
from panelwright.operators.schema import SchemaError, named, require_columns
from panelwright.panel.measures import MEASURE_COLUMNS, MEASURES
from panelwright.sources.csv_tables import read_csv, read_written_csv, write_csv
from panelwright.sources.object_folder import read_source_objects
from panelwright.sources.versions import Version, VersionedFolder
from panelwright.sources.workspace import materialise

CSV_NAMES = {
    name: name.title()
    for name in ("year", "state", *MEASURE_COLUMNS, "state_abbreviation")
}

PanelSource = DataFrame | str

_COUNTS = tuple(measure.column for measure in MEASURES if measure.is_count)
_WHOLE_COLUMNS = ("row_id", "year", *_COUNTS)
_UNNAMED_INDEX = "_c0"


def read_panel(
    spark: SparkSession, source: PanelSource, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Load and validate a panel from a DataFrame, or a path to Parquet or CSV with a header.

    Raises `SchemaError` unless it has an integer-valued `year`, a `state` and numeric `measures`,
    and CSV records match their header. Column names are case-insensitive and returned in lowercase.
    A missing `row_id` is taken from the file's unnamed index if that is unique, and otherwise
    generated deterministically.
    """
    numeric_cols = ["year", *measures]
    df = (
        source
        if isinstance(source, DataFrame)
        else _read_files(spark, str(source), numeric_cols)
    )
    required = {"state": "text"} | dict.fromkeys(numeric_cols, "number")
    panel = _cast_year_to_int(
        require_columns(_lowercase_column_names(df), required, table="panel")
    )
    dtypes = dict(panel.dtypes)
    exprs = {
        name: finite(name)
        for name in _COUNTS
        if dtypes.get(name) in ("double", "float")
    }
    if "state_abbreviation" not in dtypes:
        exprs["state_abbreviation"] = F.lit(None).cast("string")
    panel = panel.withColumns(exprs)
    return panel if "row_id" in dtypes else _with_row_ids(panel, list(required))


def write_panel_csv(panel: DataFrame, output: str) -> Version:
    """Overwrite the CSV panel in a folder, using title-case headers such as `Year` and `State`."""
    return write_csv(panel.withColumnsRenamed(CSV_NAMES), output)


def read_panel_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a panel written by `write_panel_csv`, given a schema with lowercase column names."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    csv_schema = StructType()
    for field in target_schema:
        csv_schema.add(CSV_NAMES.get(field.name, field.name), field.dataType)
    return read_written_csv(spark, path, csv_schema).toDF(*target_schema.names)


def export_panel(panel: DataFrame, output: str) -> DataFrame:
    """Write the panel as portable CSV, then read it back and return the result.

    Few CSV readers distinguish empty strings from nulls, so both are written as an empty field, as
    is NaN. All other values round-trip unchanged.
    """
    str_cols = [name for name, data_type in panel.dtypes if data_type == "string"]
    write_panel_csv(
        panel.withColumns({n: F.nullif(named(n), F.lit("")) for n in str_cols}), output
    )
    return read_panel_csv(panel.sparkSession, output, panel.schema)


def _read_files(
    spark: SparkSession, path: str, numeric_cols: Sequence[str]
) -> DataFrame:
    version = VersionedFolder(spark, path).current()
    data_path = version.path if version else path
    first_file = read_source_objects(spark, data_path).select("object_key").first()
    if first_file and first_file.object_key.endswith(".parquet"):
        return spark.read.parquet(data_path)
    raw_df = _lowercase_column_names(read_csv(spark, data_path, infer_types=False))
    cols_to_parse = [
        name for name in ("row_id", *numeric_cols) if raw_df.columns.count(name) == 1
    ]
    return _parse_numeric_columns(raw_df, cols_to_parse) if cols_to_parse else raw_df


def _parse_numeric_columns(raw_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse CSV string columns as numbers, treating markers such as `NA` as null.

    Other non-numeric values raise `SchemaError`. The parsed values are materialised so that
    validation and later passes over the data don't parse them again.
    """
    cleaned = {name: null_if_missing(F.col(name)) for name in names}
    int_exprs = {
        name: as_whole_number(cleaned[name]) for name in names if name in _WHOLE_COLUMNS
    }

    def parse_column(name: str) -> Column:
        integer = (
            F.col(f"_whole_{name}") if name in int_exprs else F.lit(None).cast("bigint")
        )
        unparsed = F.when(integer.isNull(), cleaned[name])
        invalid = F.when(~is_number(unparsed), unparsed)
        return F.struct(
            integer.alias("whole"),
            as_number(unparsed).alias("real"),
            invalid.alias("word"),
        )

    parsed_df = raw_df.withColumns(
        {f"_whole_{name}": expr for name, expr in int_exprs.items()}
    )
    parsed_df = parsed_df.withColumns({name: parse_column(name) for name in names})
    staged_df = materialise(
        parsed_df.drop(*[f"_whole_{name}" for name in int_exprs]), "csv-panel"
    )
    stats = staged_df.agg(
        *[
            F.struct(
                F.min(f"{n}.word").alias("word"), F.count(f"{n}.real").alias("reals")
            ).alias(n)
            for n in names
        ]
    ).first()
    errors = [
        f"column {n} holds {stats[n].word!r}, not a number"
        for n in names
        if stats[n].word
    ]
    if errors:
        raise SchemaError(f"panel: {'; '.join(errors)}")
    return staged_df.withColumns(
        {
            name: F.coalesce(f"{name}.real", F.col(f"{name}.whole").cast("double"))
            for name in names
        }
        | {name: F.col(f"{name}.whole") for name in int_exprs if not stats[name].reals}
    )


def _cast_year_to_int(panel: DataFrame) -> DataFrame:
    if dict(panel.dtypes)["year"] == "int":
        return panel
    year = nan_to_null(as_double("year"))
    int_year = F.col("year").try_cast("int")
    if invalid_row := panel.filter(~year.eqNullSafe(int_year)).select("year").first():
        raise SchemaError(
            f"panel: column year holds {invalid_row.year}, not a whole year"
        )
    return panel.withColumn("year", int_year)


def _with_row_ids(panel: DataFrame, tiebreak_cols: Sequence[str]) -> DataFrame:
    if _UNNAMED_INDEX in panel.columns:
        indexed = panel.withColumn(
            "row_id", as_integer(F.col(_UNNAMED_INDEX).cast("string"))
        )
        if indexed.agg(F.count("*") == F.count_distinct("row_id")).first()[0]:
            return indexed
    # Exact duplicates can be numbered in any order. The source partition ID is only included to
    # distribute them across tasks.
    order = [F.xxhash64(*map(named, sorted(panel.columns))), *tiebreak_cols, "_origin"]
    df = panel.withColumn("_origin", F.spark_partition_id())
    return materialise(
        with_row_number(df, order=order, name="row_id").drop("_origin"), "row-ids"
    )


def _lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[name.lower() for name in df.columns])
