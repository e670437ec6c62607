"""Queries that assemble and reshape the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.jobs import build_panel as build_job
from panelwright.operators.missing import drop_incomplete_rows
from panelwright.panel import series
from panelwright.panel.assembly import PlaceSeries, append_archive, unpivot_archive
from panelwright.panel.measures import CRIME, MEASURES, PANEL_YEARS, Measure
from panelwright.panel.places import attach_code
from panelwright.plans.shared import (
    CURRENT_VALUES_SQL,
    HOME_COUNTRY,
    HOME_VALUES_SQL,
    INCOME_AND_AGE_SQL,
    NAMES_SQL,
    VARIABLES_SQL,
    YEARLY_SQL,
    home_states,
    nan_to_null_sql,
)
from panelwright.sources.tables import read_table
from panelwright.sources.workspace import work_folder

_YEAR_COLUMNS = {year: f"y{year}" for year in range(2008, 2021)}


def _pivot_years_sql(columns: dict[int, str]) -> str:
    return ", ".join(
        f"max(value) FILTER (date = '{y}') AS {name}" for y, name in columns.items()
    )


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the complete state-by-year panel with state names and codes, and save it as CSV."""
    inputs = build_job.PanelInputs.read(spark, data_dir)
    return build_job.build_panel(
        inputs, work_folder(spark, "panel"), parent=HOME_COUNTRY
    ).rows


BUILD_PANEL_SQL = f"""
WITH {HOME_VALUES_SQL}, {YEARLY_SQL}, {NAMES_SQL}
SELECT place_id, year, name AS state, trunc(population)::BIGINT AS population, income, age,
       trunc(crime)::BIGINT AS crime, code AS state_abbreviation
FROM yearly JOIN home_states USING (place_id)
LEFT JOIN names USING (place_id) LEFT JOIN state_codes USING (name)
WHERE place_id NOT IN (SELECT place_id FROM gaps) AND population + income + age + crime IS NOT NULL
"""


def time_series_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the four yearly series of all known places to one column per year, 2008 to 2020."""
    observations = series.filter_by_measures(
        read_table(spark, data_dir, "observations"), MEASURES
    )
    place_ids = read_table(spark, data_dir, "places").select("place_id").distinct()
    return series.pivot_years(observations, _YEAR_COLUMNS).join(
        place_ids, "place_id", "left_semi"
    )


TIME_SERIES_WIDE_SQL = f"""
WITH {CURRENT_VALUES_SQL}
SELECT place_id, variable, {_pivot_years_sql(_YEAR_COLUMNS)}
FROM current_values SEMI JOIN places USING (place_id)
WHERE value IS NOT NULL AND variable IN ({VARIABLES_SQL})
  AND date IN (SELECT range::VARCHAR FROM range(2008, 2021))
GROUP BY place_id, variable
"""


def complete_named_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and wide-format crime series of each state whose series has no gaps."""
    observations = read_table(spark, data_dir, "observations")
    crime_series = PlaceSeries.gather(
        observations, home_states(spark, data_dir), [CRIME]
    )
    wide_df = crime_series.wide(CRIME, read_table(spark, data_dir, "place_properties"))
    return wide_df.withColumnRenamed("place_id", "state_id")


def _wide_series_sql(measure: Measure) -> str:
    return f"""
    SELECT place_id AS state_id, name AS state, {_pivot_years_sql(measure.wide_columns)}
    FROM home_values ANTI JOIN gaps USING (place_id, variable) LEFT JOIN names USING (place_id)
    WHERE variable = '{measure.variable}' GROUP BY place_id, name
    """


COMPLETE_NAMED_SERIES_SQL = (
    f"WITH {HOME_VALUES_SQL}, {NAMES_SQL} {_wide_series_sql(CRIME)}"
)


def merge_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the four complete wide-format series on state name."""
    observations = read_table(spark, data_dir, "observations")
    state_series = PlaceSeries.gather(observations, home_states(spark, data_dir))
    return state_series.merged_on_name(read_table(spark, data_dir, "place_properties"))


MERGE_MEASURES_SQL = (
    f"WITH {HOME_VALUES_SQL}, {NAMES_SQL} SELECT * FROM "
    + " NATURAL JOIN ".join(
        f"(SELECT * EXCLUDE (state_id) FROM ({_wide_series_sql(measure)}))"
        for measure in MEASURES
    )
)


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide archive into panel rows for 2011 to 2019 and add state codes."""
    long_df = unpivot_archive(read_table(spark, data_dir, "wide_archive"))
    return attach_code(long_df, read_table(spark, data_dir, "state_codes"))


_ARCHIVE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT {year} AS year, state, "
    + ", ".join(nan_to_null_sql(m.wide_columns[year], m.column) for m in MEASURES)
    + " FROM wide_archive"
    for year in PANEL_YEARS
)

WIDE_TO_LONG_SQL = f"""
SELECT archive.*, code AS state_abbreviation
FROM ({_ARCHIVE_ROWS_SQL}) archive LEFT JOIN state_codes ON state = name
"""


def append_archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the panel with the unpivoted wide archive, matching columns by name."""
    return append_archive(
        read_table(spark, data_dir, "state_years"),
        read_table(spark, data_dir, "wide_archive"),
    )


APPEND_ARCHIVE_ROWS_SQL = f"""
SELECT * REPLACE (population::DOUBLE AS population, {INCOME_AND_AGE_SQL}, crime::DOUBLE AS crime)
FROM state_years UNION ALL BY NAME ({_ARCHIVE_ROWS_SQL})
"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide archive rows that have no null or NaN in any column."""
    return drop_incomplete_rows(read_table(spark, data_dir, "wide_archive"))


DROP_INCOMPLETE_SQL = """
SELECT * FROM wide_archive
WHERE state IS NOT NULL AND COLUMNS(* EXCLUDE (state))::VARCHAR NOT IN ('nan', '-nan')
"""


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate the missing interior years in each place's four yearly series."""
    observations = read_table(spark, data_dir, "observations")
    return series.fill_gaps(series.filter_by_measures(observations, MEASURES))


FILL_SERIES_GAPS_SQL = f"""
WITH {CURRENT_VALUES_SQL},
known AS (
    SELECT place_id, variable, try_cast(date AS INT) AS year, value FROM current_values
    WHERE variable IN ({VARIABLES_SQL}) AND regexp_full_match(date, '[0-9]{{4}}')
      AND value IS NOT NULL
),
years AS (
    SELECT place_id, variable, unnest(generate_series(min(year), max(year)))::INT AS year
    FROM known GROUP BY place_id, variable
)
SELECT y.place_id, y.variable, y.year,
       if(a.year = b.year, a.value,
          a.value + (b.value - a.value) * (y.year - a.year) / (b.year - a.year)) AS value,
       a.year < b.year AS filled
FROM years y
ASOF JOIN known a ON a.place_id = y.place_id AND a.variable = y.variable AND y.year >= a.year
ASOF JOIN known b ON b.place_id = y.place_id AND b.variable = y.variable AND y.year <= b.year
"""


def series_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative change between consecutive dates for each place and variable."""
    return series.pct_change(read_table(spark, data_dir, "observations"))


SERIES_PCT_CHANGE_SQL = f"""
WITH {CURRENT_VALUES_SQL},
filled AS (
    SELECT *, last_value(value IGNORE NULLS)
        OVER (PARTITION BY place_id, variable ORDER BY date) AS carried
    FROM current_values
)
SELECT place_id, variable, date, value,
       carried / nullif(lag(carried) OVER (PARTITION BY place_id, variable ORDER BY date), 0) - 1
           AS pct_change
FROM filled
"""
