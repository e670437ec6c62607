"""Country scope and shared SQL fragments for the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.panel.measures import MEASURES, PANEL_YEARS
from panelwright.panel.places import place_ids
from panelwright.sources.tables import read_table

HOME_COUNTRY = "country/XAN"


def home_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `place_id` of each state in `HOME_COUNTRY`, the country the panel covers."""
    return place_ids(
        read_table(spark, data_dir, "places"), "State", parent=HOME_COUNTRY
    )


def nan_to_null_sql(column: str, alias: str | None = None) -> str:
    """Build a SELECT expression that replaces NaN with null in the column.

    Compares as a string because DuckDB may evaluate `isnan` from Parquet stats that ignore NaN.
    """
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column}) AS {alias or column}"


VARIABLES_SQL = ", ".join(f"'{measure.variable}'" for measure in MEASURES)
PANEL_DATES_SQL = ", ".join(f"'{year}'" for year in PANEL_YEARS)
RATE_SQL = "floor(crime::DOUBLE / nullif(population, 0)::DOUBLE * 100000)::BIGINT"

CURRENT_VALUES_SQL = """current_values AS (
    SELECT place_id, variable, date, fetched_at, if(isfinite(value), value, NULL) AS value
    FROM observations
    QUALIFY row_number() OVER (PARTITION BY place_id, variable, date ORDER BY fetched_at DESC) = 1
)"""

NAMES_SQL = """names AS (
    SELECT place_id, value AS name FROM place_properties WHERE property = 'name'
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY position) = 1
)"""

HOME_VALUES_SQL = f"""{CURRENT_VALUES_SQL},
home_states AS (
    SELECT DISTINCT place_id FROM places WHERE place_type = 'State' AND parent_id = '{HOME_COUNTRY}'
),
home_values AS (
    SELECT * FROM current_values JOIN home_states USING (place_id)
    WHERE value IS NOT NULL AND variable IN ({VARIABLES_SQL})
),
required AS (SELECT DISTINCT variable, date FROM home_values),
gaps AS (
    SELECT place_id, variable, date FROM home_states, required
    EXCEPT SELECT place_id, variable, date FROM home_values
)"""

_MEASURE_CELLS_SQL = ", ".join(
    f"max(value) FILTER (variable = '{m.variable}') AS {m.column}" for m in MEASURES
)

YEARLY_SQL = f"""yearly AS (
    SELECT place_id, try_cast(date AS INT) AS year, {_MEASURE_CELLS_SQL},
           max(fetched_at) AS updated_at
    FROM current_values WHERE date IN ({PANEL_DATES_SQL}) AND variable IN ({VARIABLES_SQL})
    GROUP BY place_id, date
)"""

LABELLED_SQL = f"""labelled AS (
    SELECT *, {RATE_SQL} AS rate, round(avg({RATE_SQL}) OVER (PARTITION BY year)) AS average_crime,
           rate - average_crime AS gap, if(gap > 0, 1, 0)::DOUBLE AS highercrime
    FROM state_years WHERE year IS NOT NULL
)"""

MODEL_ROWS_SQL = f"""{LABELLED_SQL},
model_rows AS (
    SELECT * FROM labelled
    WHERE state IS NOT NULL AND population IS NOT NULL AND isfinite(income) AND isfinite(age)
)"""

INCOME_AND_AGE_SQL = f"{nan_to_null_sql('income')}, {nan_to_null_sql('age')}"

_FIGURES_SQL = (
    f"year, state, population, {INCOME_AND_AGE_SQL}, crime, state_abbreviation"
)

UPDATED_PANEL_SQL = f"""starting AS (
    SELECT {_FIGURES_SQL}
    FROM state_years WHERE state IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state, year ORDER BY row_id DESC) = 1
),
winners AS (
    SELECT {_FIGURES_SQL}
    FROM state_year_updates WHERE state IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY state, year ORDER BY received_at DESC, update_id DESC) = 1
),
updated_panel AS (
    SELECT *, 'kept' AS origin FROM starting ANTI JOIN winners USING (state, year)
    UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN starting USING (state, year)
    UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN starting USING (state, year)
)"""

# `above_min` is the value minus its group's minimum, which preserves precision at low variance.
NUMBER_STATISTICS_SQL = """avg(number) AS mean, stddev_samp(above_min) AS std, min(number) AS min,
    quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50,
    quantile_cont(number, 0.75) AS p75, max(number) AS max"""

TEXT_STATISTICS_SQL = """count(*) AS unique_count, first(text ORDER BY n DESC, text) AS top,
    max(n) AS freq"""
