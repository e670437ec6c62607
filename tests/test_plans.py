"""Tests for physical plan properties that matter at scale: scans, shuffles and broadcasts."""

from __future__ import annotations

import re

import pytest

from panelwright.plans import catalogue
from tests.support import get_physical_plan, settings

QUERIES = catalogue()


@pytest.fixture
def plan(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"\bExchange ", plan_text))


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("label_panel", 0),
        ("train_test_split", 0),
        ("wide_to_long", 0),
        ("assemble_features", 0),
        ("score_default_model", 0),
        ("series_pct_change", 1),
        ("observation_revisions", 1),
        ("last_year_forecast", 1),
        ("file_rows_with_nulls", 1),
    ],
)
def test_plan_limits_shuffles_and_avoids_python_udfs_and_cross_joins(plan, name, most):
    plan_text = plan(name)
    assert count_shuffles(plan_text) <= most
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan_text)


def test_gap_snapshot_pushes_down_year_filter_and_prunes_columns(plan):
    plan_text = plan("gap_snapshot")
    assert "In(year, [2011,2019])" in plan_text and "income" not in plan_text


def test_series_filters_are_pushed_down_to_scan(plan):
    assert re.search(
        r"PushedFilters: \[In\(variable, .*In\(date, ", plan("time_series_wide")
    )


@pytest.mark.parametrize("name", ["top_gap_states"])
def test_top_n_applies_partial_limit_before_shuffle(plan, name):
    assert re.search("WindowGroupLimit.*Partial", plan(name))


@pytest.mark.parametrize("name", ["roc_curve", "index_states"])
def test_global_ordering_avoids_single_partition(plan, name):
    assert not re.search("SinglePartition|percentile", plan(name))


def test_csv_body_is_split_into_records_once(plan):
    assert (
        plan("panel_csv_rejects").count("regexp_extract_all(CASE WHEN StartsWith(body")
        == 1
    )


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
