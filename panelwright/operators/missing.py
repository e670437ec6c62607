"""Missing value handling for typed DataFrames: null in any column, NaN in floating-point ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from panelwright.functions.numbers import nan_to_null
from panelwright.operators.schema import named


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {
            field.name: nan_to_null(named(field.name)).cast(field.dataType)
            for field in df.schema
            if _is_floating(field)
        }
    )


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with any missing value. Zero, infinity and empty strings are not missing."""
    return df.filter(~F.array_contains(F.array(*map(_is_missing, df.schema)), True))


def incomplete_rows(df: DataFrame) -> DataFrame:
    """Return the rows that `drop_incomplete_rows` removes, listing their `missing_columns`."""
    missing_names = F.array(
        *[F.when(_is_missing(field), field.name) for field in df.schema]
    )
    return df.withColumn("missing_columns", F.array_compact(missing_names)).filter(
        F.size("missing_columns") > 0
    )


def _is_missing(field: StructField) -> Column:
    column = named(field.name)
    return column.isNull() | F.isnan(column) if _is_floating(field) else column.isNull()


def _is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))
