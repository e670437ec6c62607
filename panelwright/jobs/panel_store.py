"""Persistent panel that supports upserting revised values, new years and new states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.panel.updates import (
    ENTRY_SCHEMA,
    entries_to_panel,
    has_key,
    panel_to_entries,
    updates_to_entries,
    winning_entries,
)
from panelwright.sources.actions import run_concurrently
from panelwright.sources.stored_table import StoredTable


class PanelStore:
    """Panel keyed by state and year. Writes are interruptible, idempotent and order-independent."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._panel = StoredTable(
            spark, f"{folder}/panel", ENTRY_SCHEMA, winning_entries
        )
        self._quarantine = StoredTable(
            spark, f"{folder}/quarantine", ENTRY_SCHEMA, lambda df: df.distinct()
        )

    def start_from(self, panel: DataFrame) -> None:
        """Load the initial panel, keeping the highest `row_id` per state and year."""
        self._merge(panel_to_entries(panel))

    def apply(self, updates: DataFrame) -> None:
        """Upsert full rows. Only the updates are written; the panel is not rewritten."""
        self._merge(updates_to_entries(updates))

    def compact(self) -> None:
        """Rewrite the full panel so that updates no longer need to be merged on read."""
        self._panel.compact()

    def read(self) -> DataFrame:
        """Return the current panel, including each row's `origin`."""
        return entries_to_panel(self._panel.read())

    def quarantined(self) -> DataFrame:
        """Return rows rejected for a missing state or year. `source_id` is the row or update ID."""
        return self._quarantine.read()

    def _merge(self, entries: DataFrame) -> None:
        run_concurrently(
            self._spark,
            lambda: self._panel.merge(entries.filter(has_key())),
            lambda: self._quarantine.merge(entries.filter(~has_key())),
        )
