"""Reshape and combine wide tables, which have a `<prefix>_<year>` column per measure and year."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.operators.schema import SchemaError, require_columns
from panelwright.operators.skew import skew_aware_join


def wide_column_name(prefix: str, year: int) -> str:
    """Return the wide-format column name for a measure prefix and year."""
    return f"{prefix}_{year}"


def wide_to_long(
    df: DataFrame,
    *,
    ids: Sequence[str],
    measures: Mapping[str, str],
    years: Sequence[int],
) -> DataFrame:
    """Unpivot to one row per input row and year, with the ids, `year` and a double per measure.

    `measures` maps each column prefix to its measure name. No shuffle is needed. Raises
    `SchemaError` if the column for any measure and year is missing.
    """
    required = {
        wide_column_name(prefix, year): "number"
        for year in years
        for prefix in measures
    }
    structs = [
        F.struct(
            F.lit(year).alias("year"),
            *[
                F.col(wide_column_name(prefix, year)).cast("double").alias(name)
                for prefix, name in measures.items()
            ],
        )
        for year in years
    ]
    return require_columns(df, required, table="wide table").select(
        *ids, F.inline(F.array(*structs))
    )


def join_tables(tables: Sequence[DataFrame], *, on: str) -> DataFrame:
    """Inner-join the tables on one column. Duplicate join keys produce every row combination."""
    name_counts = Counter(
        name.lower() for table in tables for name in table.drop(on).columns
    )
    duplicate_names = sorted(name for name, count in name_counts.items() if count > 1)
    if duplicate_names:
        raise SchemaError(
            f"columns in more than one table: {', '.join(duplicate_names)}"
        )
    return reduce(lambda left, right: skew_aware_join(left, right, on), tables)


def union_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
