"""Compare each catalogue query with its reference SQL, where one is defined."""

from __future__ import annotations

import sys

import pytest

from panelwright.plans import catalogue
from tests.comparison import assert_tables_equal, run_sql
from tests.support import settings

QUERIES = catalogue()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


def assert_query_matches_sql(spark, name, data_dir):
    assert_tables_equal(
        QUERIES[name](spark, data_dir), run_sql(data_dir, SQL_STATEMENTS[name])
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases_via_large_data_code_paths(
    spark, awkward_dir, as_if_large, name
):
    assert run_sql(awkward_dir, SQL_STATEMENTS[name]).num_rows > 0
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)
