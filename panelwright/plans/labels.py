"""Queries that compare each state's crime rate with the national average for the same year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.jobs import label_panel as label_job
from panelwright.panel import labels, reports
from panelwright.panel.measures import SNAPSHOT_YEARS
from panelwright.panel.updates import find_changed_labels
from panelwright.plans.shared import LABELLED_SQL, RATE_SQL, UPDATED_PANEL_SQL
from panelwright.sources.tables import read_table


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_years")


def label_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each panel row by whether its crime rate exceeds that year's national average."""
    return label_job.label_panel(spark, _panel(spark, data_dir))


LABEL_PANEL_SQL = f"""
WITH {LABELLED_SQL}
SELECT row_id, year, state, population, crime, rate AS crime_per_hundred_thousand, average_crime,
       highercrime
FROM labelled
"""


def baseline_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national average crime rate, ordered by year."""
    return reports.trend(labels.yearly_averages(_panel(spark, data_dir)))


BASELINE_TREND_SQL = f"""
WITH {LABELLED_SQL}
SELECT year, count(rate) AS rate_count, average_crime FROM labelled GROUP BY ALL ORDER BY year
"""


def baseline_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year relative change in the national average, ordered by year."""
    return reports.yearly_change(labels.yearly_averages(_panel(spark, data_dir)))


BASELINE_CHANGE_SQL = f"""
SELECT year, average_crime,
       average_crime / nullif(lag(average_crime) OVER (ORDER BY year), 0) - 1 AS crime_pct_change
FROM ({BASELINE_TREND_SQL}) WHERE average_crime IS NOT NULL
QUALIFY crime_pct_change IS NOT NULL ORDER BY year
"""


def above_baseline_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's above-average label for the 2011 and 2019 maps."""
    return reports.above_average_map(reports.label_years(_panel(spark, data_dir)))


ABOVE_BASELINE_SNAPSHOT_SQL = f"""
WITH {LABELLED_SQL}
SELECT row_id, year, state, state_abbreviation, highercrime FROM labelled WHERE year IN (2011, 2019)
"""


def gap_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's deviation from the national average for the 2011 and 2019 maps."""
    return reports.gap_map(reports.label_years(_panel(spark, data_dir)))


GAP_SNAPSHOT_SQL = f"""
WITH {LABELLED_SQL}
SELECT row_id, year, state, state_abbreviation, gap AS crime_difference
FROM labelled WHERE year IN (2011, 2019)
"""


def snapshot_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify states by whether they crossed the national average between 2011 and 2019."""
    return reports.compare_year_gaps(
        reports.label_years(_panel(spark, data_dir)), *SNAPSHOT_YEARS
    )


SNAPSHOT_SHIFT_SQL = f"""
WITH {LABELLED_SQL},
latest AS (
    SELECT state, year, gap FROM labelled WHERE gap IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state, year ORDER BY row_id DESC) = 1
)
SELECT state, early.gap AS difference_2011, late.gap AS difference_2019,
       if(early.gap > 0, if(late.gap > 0, 'stayed_above', 'fell'),
                         if(late.gap > 0, 'rose', 'stayed_below')) AS shift
FROM latest early JOIN latest late USING (state) WHERE early.year = 2011 AND late.year = 2019
"""


def top_gap_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top ten rows by crime rate, with their deviation from the average."""
    return reports.top_rates_by_year(labels.label_panel(_panel(spark, data_dir)))


TOP_GAP_STATES_SQL = f"""
WITH {LABELLED_SQL}
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY rate DESC, row_id))::INT AS rank,
       row_id, state, rate AS crime_per_hundred_thousand, gap AS crime_difference
FROM labelled WHERE rate IS NOT NULL QUALIFY rank <= 10
"""


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each state's crime rate relative to the national average across all years."""
    return reports.summarise_states(labels.label_panel(_panel(spark, data_dir)))


STATE_SUMMARY_SQL = f"""
WITH {LABELLED_SQL}
SELECT state, count(*) AS row_count, count(DISTINCT year) AS year_count, min(year) AS first_year,
       max(year) AS last_year, count(DISTINCT year) FILTER (highercrime = 1) AS years_above,
       avg(gap) AS mean_difference
FROM labelled WHERE state IS NOT NULL GROUP BY state
"""


def weighted_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the unweighted and population-weighted averages and count the labels that differ."""
    return reports.compare_weighted_baseline(_panel(spark, data_dir))


WEIGHTED_BASELINE_SQL = f"""
WITH {LABELLED_SQL},
totals AS (
    SELECT year, sum(crime)::BIGINT AS total_crime, sum(population)::BIGINT AS total_population,
           total_crime::DOUBLE / nullif(total_population, 0) * 100000 AS pooled_rate
    FROM labelled WHERE rate IS NOT NULL GROUP BY year
)
SELECT year, average_crime, total_crime, total_population, pooled_rate,
       count(*) FILTER (highercrime <> if(rate > pooled_rate, 1, 0)) AS rows_disagreeing
FROM labelled JOIN totals USING (year) GROUP BY ALL
"""


def relabel_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that change after applying updates, including for states with no update."""
    updates = read_table(spark, data_dir, "state_year_updates")
    return find_changed_labels(_panel(spark, data_dir), updates)


_RELABELLED_SQL = f"""SELECT *, {RATE_SQL} AS rate,
    round(avg({RATE_SQL}) OVER (PARTITION BY year)) AS average,
    if(rate > average, 1, 0)::DOUBLE AS label"""

RELABEL_AFTER_UPDATES_SQL = f"""
WITH {UPDATED_PANEL_SQL},
earlier AS ({_RELABELLED_SQL} FROM starting), later AS ({_RELABELLED_SQL} FROM updated_panel)
SELECT state, year, earlier.rate AS old_rate, later.rate AS new_rate,
       earlier.average AS old_average, later.average AS new_average,
       earlier.label AS old_label, later.label AS new_label, origin = 'updated' AS updated
FROM earlier JOIN later USING (state, year) WHERE earlier.label <> later.label
"""
