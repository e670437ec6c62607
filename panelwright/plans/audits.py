"""Data quality queries for the panel and its source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.operators.missing import replace_nan_with_null, incomplete_rows
from panelwright.panel import audits, places, series
from panelwright.plans.shared import (
    CURRENT_VALUES_SQL,
    HOME_VALUES_SQL,
    INCOME_AND_AGE_SQL,
    NAMES_SQL,
    VARIABLES_SQL,
    home_states,
)
from panelwright.sources.tables import read_table


def validate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the row-level rule violations that would break or distort labelling, training or maps."""
    return audits.find_rule_violations(
        read_table(spark, data_dir, "state_years"),
        read_table(spark, data_dir, "state_codes"),
    )


VALIDATE_PANEL_SQL = """
WITH checked AS (
    SELECT row_id,
           year IS NULL OR state IS NULL AS missing_key,
           population IS NULL OR crime IS NULL
               OR NOT coalesce(isfinite(income) AND isfinite(age), false) AS missing_measure,
           population <= 0 AS bad_population,
           crime < 0 AS negative_crime,
           NOT missing_key AND count(*) OVER (PARTITION BY state, year) > 1 AS repeated_key,
           state IS NOT NULL AND name IS NULL AS unknown_state,
           name IS NOT NULL AND state_abbreviation IS DISTINCT FROM code AS wrong_code
    FROM state_years LEFT JOIN state_codes ON state = name
)
SELECT row_id, rule
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (row_id)) INTO NAME rule VALUE broken) WHERE broken
"""


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows that contain a null or NaN, with the names of the affected columns."""
    return incomplete_rows(
        replace_nan_with_null(read_table(spark, data_dir, "state_years"))
    )


ROWS_WITH_NULLS_SQL = f"""
WITH blanked AS (SELECT * REPLACE ({INCOME_AND_AGE_SQL}) FROM state_years)
SELECT *, list_where(
    ['year', 'state', 'population', 'income', 'age', 'crime', 'state_abbreviation'],
    [year IS NULL, state IS NULL, population IS NULL, income IS NULL, age IS NULL, crime IS NULL,
     state_abbreviation IS NULL]) AS missing_columns
FROM blanked WHERE len(missing_columns) > 0
"""


def completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing dates by state and variable, showing which states the panel excludes."""
    observations = read_table(spark, data_dir, "observations")
    return audits.audit_completeness(observations, home_states(spark, data_dir))


COMPLETENESS_AUDIT_SQL = f"""
WITH {HOME_VALUES_SQL}
SELECT place_id, variable,
       (SELECT count(*) FROM required r WHERE r.variable = v.variable) AS required_dates,
       (SELECT count(*) FROM home_values h
        WHERE h.place_id = s.place_id AND h.variable = v.variable) AS present_dates,
       (SELECT min(date) FROM gaps g
        WHERE g.place_id = s.place_id AND g.variable = v.variable) AS first_missing_date,
       place_id NOT IN (SELECT place_id FROM gaps) AS state_complete
FROM home_states s, unnest([{VARIABLES_SQL}]) v(variable)
"""


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places with the same type and name, which a name-keyed join or model would conflate."""
    return places.find_name_collisions(
        read_table(spark, data_dir, "places"),
        read_table(spark, data_dir, "place_properties"),
    )


NAME_COLLISIONS_SQL = f"""
WITH {NAMES_SQL}
SELECT place_type, name, count(DISTINCT place_id) AS place_count,
       min(place_id) AS first_place_id, max(place_id) AS last_place_id
FROM places JOIN names USING (place_id) WHERE place_type IS NOT NULL AND name IS NOT NULL
GROUP BY place_type, name HAVING place_count > 1
"""


def place_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each observed place's data coverage and whether it is listed in `places`."""
    table_names = ("observations", "places", "place_properties")
    return audits.coverage(*[read_table(spark, data_dir, name) for name in table_names])


PLACE_COVERAGE_SQL = f"""
WITH {CURRENT_VALUES_SQL}, {NAMES_SQL},
delivered AS (
    SELECT place_id, count(*) AS row_count, count(DISTINCT variable) AS variable_count
    FROM observations GROUP BY place_id
),
valued AS (
    SELECT place_id, count(*) AS value_count, min(date) AS first_date, max(date) AS last_date
    FROM current_values WHERE value IS NOT NULL GROUP BY place_id
)
SELECT place_id, place_id IN (SELECT place_id FROM places) AS listed, name, row_count,
       variable_count, coalesce(value_count, 0) AS value_count, first_date, last_date
FROM delivered LEFT JOIN valued USING (place_id) LEFT JOIN names USING (place_id)
"""


def observation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that changed between fetches, to explain why a rebuilt panel differs."""
    return series.find_revisions(read_table(spark, data_dir, "observations"))


OBSERVATION_REVISIONS_SQL = """
WITH fetches AS (
    SELECT DISTINCT * REPLACE (if(isfinite(value), value, NULL) AS value) FROM observations
),
pairs AS (
    SELECT place_id, variable, date, fetched_at, lag(fetched_at) OVER point AS previous_fetched_at,
           lag(value) OVER point AS old_value, value AS new_value
    FROM fetches WINDOW point AS (PARTITION BY place_id, variable, date ORDER BY fetched_at)
)
SELECT *, CASE WHEN old_value IS NULL THEN 'supplied' WHEN new_value IS NULL THEN 'withdrawn'
               ELSE 'revised' END AS change
FROM pairs WHERE previous_fetched_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""
