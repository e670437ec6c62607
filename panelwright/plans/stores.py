"""Queries that write a table to storage and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.jobs.observation_store import ObservationStore
from panelwright.jobs.panel_io import export_panel
from panelwright.jobs.panel_store import PanelStore
from panelwright.plans.shared import (
    CURRENT_VALUES_SQL,
    INCOME_AND_AGE_SQL,
    UPDATED_PANEL_SQL,
)
from panelwright.sources.tables import read_table
from panelwright.sources.workspace import work_folder


def export_panel_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel as CSV and read it back with its declared schema."""
    return export_panel(
        read_table(spark, data_dir, "state_years"), work_folder(spark, "export")
    )


EXPORT_PANEL_CSV_SQL = f"""
SELECT * REPLACE (nullif(state, '') AS state, {INCOME_AND_AGE_SQL},
                  nullif(state_abbreviation, '') AS state_abbreviation)
FROM state_years
"""


def upsert_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revised values, new years and new states into the stored panel and return it."""
    store = PanelStore(spark, work_folder(spark, "stored-panel"))
    store.start_from(read_table(spark, data_dir, "state_years"))
    store.apply(read_table(spark, data_dir, "state_year_updates"))
    return store.read()


UPSERT_PANEL_SQL = f"WITH {UPDATED_PANEL_SQL} SELECT * FROM updated_panel"


def refresh_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store in batches and return the latest value per place, variable and date."""
    store = ObservationStore(spark, work_folder(spark, "latest-observations"))
    store.backfill(read_table(spark, data_dir, "observations"))
    return store.read()


REFRESH_OBSERVATIONS_SQL = f"""
WITH {CURRENT_VALUES_SQL}
SELECT place_id, variable, date, value, fetched_at, first_fetched_at
FROM current_values NATURAL JOIN (
    SELECT place_id, variable, date, min(fetched_at) AS first_fetched_at
    FROM observations GROUP BY ALL
)
"""
