"""Helpers for comparing Spark results against DuckDB or other Spark results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(files).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order, with doubles within 1e-9."""
    left, right = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _columns(left) == _columns(right)
    assert left.num_rows == right.num_rows
    for actual_row, expected_row in zip(
        sorted_rows(left), sorted_rows(right), strict=True
    ):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples in a sort order that tolerates small floating-point differences."""
    arrow = table.toArrow() if isinstance(table, DataFrame) else table
    types = arrow.schema.types
    sort_indices = sorted(range(len(types)), key=lambda i: types[i] == pa.float64())
    rows = zip(*[column.to_pylist() for column in arrow.columns], strict=True)
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in sort_indices])


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, f.dataType.simpleString()) for f in from_arrow_schema(table.schema)
    ]


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (
        1,
        [_sort_key(item) for item in value] if isinstance(value, list) else value,
    )


def _close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
