"""Queries that run a streaming job over all available input and return its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.jobs.score_updates import save_model
from panelwright.plans.bucket import FILE_ROWS_SQL
from panelwright.plans.labels import BASELINE_TREND_SQL
from panelwright.plans.shared import (
    CURRENT_VALUES_SQL,
    RATE_SQL,
    UPDATED_PANEL_SQL,
    YEARLY_SQL,
)
from panelwright.sources.tables import read_table, stream_table
from panelwright.sources.workspace import work_folder
from panelwright.streaming.objects import FileProfiler
from panelwright.streaming.observations import FetchMonitor, PanelAssembly
from panelwright.streaming.updates import UpdateLabeller, UpdateScorer, YearBaseline


def stream_panel_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update panel rows incrementally as their four measures are added, revised or retracted."""
    job = PanelAssembly(spark, work_folder(spark, "panel-assembly"))
    return job.catch_up(stream_table(spark, data_dir, "observations"))


STREAM_PANEL_ASSEMBLY_SQL = f"""
WITH {CURRENT_VALUES_SQL}, {YEARLY_SQL} SELECT * FROM yearly WHERE COLUMNS(*) IS NOT NULL
"""


def stream_fetch_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily volume, duplicates and missing values in the observation stream."""
    job = FetchMonitor(spark, work_folder(spark, "fetch-monitor"))
    return job.catch_up(stream_table(spark, data_dir, "observations"))


STREAM_FETCH_MONITOR_SQL = """
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS day, variable, count(*) AS delivered_rows,
       count(DISTINCT (place_id, date, fetched_at)) AS distinct_rows,
       count(DISTINCT (place_id, date, fetched_at))
           FILTER (value IS NULL OR NOT isfinite(value)) AS missing_rows
FROM observations GROUP BY ALL
"""


def stream_year_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each year's national average crime rate as updates are upserted into the panel."""
    panel_df = read_table(spark, data_dir, "state_years")
    job = YearBaseline(spark, work_folder(spark, "year-baseline"), panel_df)
    return job.catch_up(stream_table(spark, data_dir, "state_year_updates"))


STREAM_YEAR_BASELINE_SQL = f"""
WITH {UPDATED_PANEL_SQL}
SELECT year, count(*) AS state_count, count({RATE_SQL}) AS rate_count,
       round(avg({RATE_SQL})) AS average_crime
FROM updated_panel GROUP BY year
"""


def stream_label_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each incoming update by whether its rate exceeds the published average for its year."""
    panel_df = read_table(spark, data_dir, "state_years")
    job = UpdateLabeller(spark, work_folder(spark, "label-updates"), panel_df)
    return job.catch_up(stream_table(spark, data_dir, "state_year_updates"))


STREAM_LABEL_UPDATES_SQL = f"""
SELECT DISTINCT update_id, year, state, {RATE_SQL} AS crime_per_hundred_thousand, average_crime,
       if(crime_per_hundred_thousand > average_crime, 1, 0)::DOUBLE AS highercrime
FROM state_year_updates JOIN ({BASELINE_TREND_SQL}) USING (year)
"""


def stream_score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming updates with a saved model and summarise by day to monitor drift."""
    work_dir = work_folder(spark, "score-updates")
    save_model(spark, read_table(spark, data_dir, "state_years"), f"{work_dir}/model")
    job = UpdateScorer(spark, work_dir, f"{work_dir}/model")
    return job.catch_up(stream_table(spark, data_dir, "state_year_updates"))


def stream_profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each CSV file once on arrival, reporting its row, column and null counts."""
    job = FileProfiler(spark, work_folder(spark, "profile-files"))
    return job.catch_up(stream_table(spark, data_dir, "bucket_objects"))


STREAM_PROFILE_FILES_SQL = f"""
WITH {FILE_ROWS_SQL}
SELECT object_key, modified_at, row_count, column_count,
       coalesce(sum(null_count), 0)::BIGINT AS null_cells,
       count(*) FILTER (null_count > 0) AS rows_with_nulls
FROM files JOIN shapes USING (object_key) LEFT JOIN file_rows USING (object_key) GROUP BY ALL
"""
