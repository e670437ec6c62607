"""Test queries on small synthetic datasets against hand-computed results."""

from __future__ import annotations

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from panelwright.panel.measures import CRIME, POPULATION
from panelwright.plans import catalogue
from panelwright.plans.shared import HOME_COUNTRY
from panelwright.sources.literals import literal_table
from panelwright.sources.tables import SCHEMAS, table_path
from tests.comparison import sorted_rows

PEOPLE = POPULATION.variable
CRIMES = CRIME.variable


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        for table, rows in tables.items():
            literal_table(spark, rows, SCHEMAS[table]).write.parquet(
                table_path(tmp_path, table)
            )
        return catalogue()[query_name](spark, str(tmp_path))

    return run_query


def day(day_of_month):
    return datetime(2021, 1, day_of_month, tzinfo=UTC)


def report(place, population, crime):
    return [
        (place, PEOPLE, "2015", population, day(1)),
        (place, CRIMES, "2015", crime, day(1)),
    ]


def make_crime_stats(year, state, crime, population=8):
    """Build a state-year row. At population 8, each crime adds exactly 12,500 to the rate."""
    return year, state, population, 1.0, 1.0, crime, "AL"


def test_series_pct_change(run):
    values = {"2010": 100, "2011": math.nan, "2011-06": 150, "2015": 0, "2016": 5}
    rows = [("a", "v", date, value, day(2)) for date, value in values.items()]
    rows += [("a", "v", "2011", 120, day(1)), rows[0], ("b", "v", "2017", 9, day(1))]
    assert [
        row[2:] for row in sorted_rows(run("series_pct_change", observations=rows))
    ] == [
        ("2010", 100, None),
        ("2011", None, 0),
        ("2011-06", 150, 0.5),
        ("2015", 0, -1),
        ("2016", 5, None),
        ("2017", 9, None),
    ]


def test_fill_series_gaps_interpolates_interior_years(run):
    values = {
        "2009": None,
        "2011": 10,
        "2012": math.inf,
        "2013-06": 99,
        "2014": 40,
        "2015": None,
    }
    rows = [("a", PEOPLE, date, value, day(2)) for date, value in values.items()]
    rows += [("a", PEOPLE, "2012", 7, day(1)), ("a", "other", "2012", 7, day(1))]
    assert [
        row[2:] for row in sorted_rows(run("fill_series_gaps", observations=rows))
    ] == [
        (2011, 10, False),
        (2012, 20, True),
        (2013, 30, True),
        (2014, 40, False),
    ]


def test_observation_revisions(run):
    values = [None, math.nan, 5, 5, 6, math.inf]
    rows = [
        ("a", "v", "2015", value, day(day_num))
        for day_num, value in enumerate(values, 1)
    ] * 2
    day_cols = [F.day(name) for name in ("previous_fetched_at", "fetched_at")]
    result_df = run("observation_revisions", observations=rows[::-1])
    assert sorted_rows(
        result_df.select(*day_cols, "old_value", "new_value", "change")
    ) == [
        (2, 3, None, 5, "supplied"),
        (4, 5, 5, 6, "revised"),
        (5, 6, 6, None, "withdrawn"),
    ]


def test_completeness_audit(run):
    places = [(state, "State", HOME_COUNTRY) for state in "abc"] + [
        ("x", "State", "abroad")
    ]
    points = [("a", "2008", 1), ("a", "2011", 1), ("b", "2008", 1), ("b", "2011", None)]
    rows = [
        (place, PEOPLE, date, n, day(1))
        for place, date, n in [*points, ("x", "1999", 1)]
    ]
    result_df = run("completeness_audit", places=places, observations=rows)
    assert result_df.count() == 12
    assert sorted_rows(
        result_df.filter(F.col("variable") == PEOPLE).drop("variable")
    ) == [
        ("a", 2, 2, None, True),
        ("b", 2, 1, "2011", False),
        ("c", 2, 0, "2008", False),
    ]


def test_county_in_two_states_is_labelled_per_state(run):
    places = [("s", "State", None), ("t", "State", None), ("lost", "County", "nowhere")]
    places += [
        (county, "County", state) for county, state in ("as", "bs", "bt", "ct", "ct")
    ]
    rows = [
        *report("a", 8, 1),
        *report("b", 8, 2),
        *report("c", 8, 6),
        *report("lost", 8, 8),
    ]
    assert sorted_rows(
        run("label_counties", places=places, observations=rows).drop("year")
    ) == [
        ("s", "a", 12500, 18750, 0),
        ("s", "b", 25000, 18750, 1),
        ("t", "b", 25000, 50000, 0),
        ("t", "c", 75000, 50000, 1),
    ]


def test_rollup_counts_city_once_per_ancestor_despite_multiple_paths(run):
    places = [
        ("a", "City", "k"),
        ("a", "City", "s"),
        ("b", "City", "a"),
        ("mute", "City", "k"),
    ]
    places += [("k", "County", "s"), ("s", "State", "top"), ("s", "State", "a")]
    rows = [*report("a", 6.9, 1), *report("b", 2, 1.5)]
    rows += [*report("mute", 5, None), *report("k", 9, 9)]
    assert sorted_rows(
        run("rollup_city_crime", places=places, observations=rows).drop("year")
    ) == [
        ("a", 1, 2, 1, 50000),
        *[(place, 2, 8, 2, 25000) for place in ("k", "s", "top")],
    ]


def test_state_without_updates_is_relabelled_when_average_changes(run):
    panel = [
        (n, *make_crime_stats(2015, state, n))
        for n, state in ((1, "A"), (3, "B"), (2, "C"))
    ]
    updates = [
        (2, day(1), *make_crime_stats(2015, "A", 0)),
        (1, day(2), *make_crime_stats(2015, "A", 6)),
    ]
    updates += [(3, day(1), *make_crime_stats(2015, "New", 5))]
    result_df = run(
        "relabel_after_updates", state_years=panel, state_year_updates=updates
    )
    assert sorted_rows(result_df) == [
        ("A", 2015, 12500, 75000, 25000, 50000, 0, 1, True),
        ("B", 2015, 37500, 37500, 25000, 50000, 1, 0, False),
    ]


def test_snapshot_shift(run):
    crimes = {2011: [3, 3, 0, 2], 2019: [5, 1, 6, 4, 4]}
    rows = [
        make_crime_stats(year, "ABCDE"[i], n)
        for year in crimes
        for i, n in enumerate(crimes[year])
    ]
    result_df = run(
        "snapshot_shift", state_years=[(n, *row) for n, row in enumerate(rows)]
    )
    assert sorted_rows(result_df) == [
        ("A", 12500, 12500, "stayed_above"),
        ("B", 12500, -37500, "fell"),
        ("C", -25000, 25000, "rose"),
        ("D", 0, 0, "stayed_below"),
    ]


def test_validate_panel_reports_each_rule_violation(run):
    rows = [
        make_crime_stats(2010, "Alder", 1),
        make_crime_stats(None, "Alder", 1),
        make_crime_stats(2011, "Alder", None, 0),
        make_crime_stats(2012, "Alder", -1),
        make_crime_stats(2012, "Alder", 1),
        make_crime_stats(2010, "alder", 1),
        make_crime_stats(2010, "Birch", 1),
    ]
    panel = [(n, *row) for n, row in enumerate(rows)]
    codes = [("Alder", "AL"), ("Birch", "BI")]
    assert sorted_rows(run("validate_panel", state_years=panel, state_codes=codes)) == [
        (1, "missing_key"),
        (2, "bad_population"),
        (2, "missing_measure"),
        (3, "negative_crime"),
        (3, "repeated_key"),
        (4, "repeated_key"),
        (5, "unknown_state"),
        (6, "wrong_code"),
    ]
