"""Upsert a feed of updates into a panel.

Initial panel rows and updates are both represented as *entries* keyed by state and year. The entry
with the highest precedence is kept: updates override initial rows, and ties are broken by the later
`received_at`, then the higher id. Because this is a plain maximum, the merge is order-independent
and idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.rates import flag_above, rounded_mean
from panelwright.operators.missing import replace_nan_with_null
from panelwright.operators.skew import skew_aware_join, inline_if_small
from panelwright.panel.labels import crime_rate
from panelwright.panel.measures import MEASURE_COLUMNS
from panelwright.sources.workspace import checkpoint

KEY = ("year", "state")
VALUE_COLUMNS = (*MEASURE_COLUMNS, "state_abbreviation")
ENTRY_SCHEMA = (
    "year int, state string, population bigint, income double, age double, crime bigint, "
    "state_abbreviation string, received_at timestamp, source_id bigint, in_start boolean"
)


def has_key() -> Column:
    """Return a predicate that is true when both state and year are non-null."""
    return F.col("state").isNotNull() & F.col("year").isNotNull()


def panel_to_entries(panel: DataFrame) -> DataFrame:
    """Convert panel rows to the entry schema."""
    return _to_entries(panel, F.lit(None).cast("timestamp"), "row_id", in_start=True)


def updates_to_entries(updates: DataFrame) -> DataFrame:
    """Convert update rows to the entry schema."""
    return _to_entries(updates, F.col("received_at"), "update_id", in_start=False)


def winning_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by state and year, keeping the one with the highest precedence.

    `in_start` indicates whether the key was present in the initial panel.
    """
    latest = F.max_by(
        F.struct(*VALUE_COLUMNS, "received_at", "source_id"), _precedence()
    )
    return (
        entries.groupBy("state", "year")
        .agg(latest.alias("winner"), F.bool_or("in_start").alias("in_start"))
        .select(*KEY, "winner.*", "in_start")
    )


def rate_changes(current_entries: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the crime rate for each state and year before and after merging in `entries`.

    `old_rate` comes from the already deduplicated `current_entries`, and `new_rate` from the merged
    result. `inserted` is true for keys that had no current entry.
    """
    is_current = F.col("so_far")
    return (
        current_entries.withColumn("so_far", F.lit(True))
        .unionByName(entries.withColumn("so_far", F.lit(False)))
        .groupBy("state", "year")
        .agg(
            F.max(F.when(is_current, crime_rate())).alias("old_rate"),
            F.max_by(crime_rate(), _precedence()).alias("new_rate"),
            F.bool_and(~is_current).alias("inserted"),
        )
    )


def entries_to_panel(latest_entries: DataFrame) -> DataFrame:
    """Convert deduplicated entries to panel rows with an `origin` of kept, updated or inserted."""
    origin = (
        F.when(F.col("received_at").isNull(), "kept")
        .when(F.col("in_start"), "updated")
        .otherwise("inserted")
    )
    return latest_entries.select(*KEY, *VALUE_COLUMNS, origin.alias("origin"))


def find_changed_labels(panel: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the state-years in the initial panel whose label changes after applying the updates.

    A row that was not updated can also change label if its year's average crosses its rate.
    """
    entries = (
        panel_to_entries(panel)
        .unionByName(updates_to_entries(updates))
        .filter(has_key())
    )
    in_start = F.col("in_start")
    rates = checkpoint(
        entries.groupBy("state", "year").agg(
            F.max_by(crime_rate(), F.when(in_start, F.col("source_id"))).alias(
                "old_rate"
            ),
            F.max_by(crime_rate(), _precedence()).alias("new_rate"),
            F.bool_or(in_start).alias("in_start"),
            F.bool_or(~in_start).alias("updated"),
        )
    )
    yearly_averages = rates.groupBy("year").agg(
        rounded_mean("old_rate").alias("old_average"),
        rounded_mean("new_rate").alias("new_average"),
    )
    return (
        skew_aware_join(
            rates.filter(in_start), inline_if_small(yearly_averages), "year"
        )
        .select(
            "state",
            "year",
            "old_rate",
            "new_rate",
            "old_average",
            "new_average",
            flag_above(F.col("old_rate"), F.col("old_average")).alias("old_label"),
            flag_above(F.col("new_rate"), F.col("new_average")).alias("new_label"),
            "updated",
        )
        .filter(F.col("old_label") != F.col("new_label"))
    )


def _precedence() -> Column:
    # Initial rows have a null received_at. Nulls sort lowest, so updates take precedence.
    return F.struct("received_at", "source_id")


def _to_entries(
    df: DataFrame, received_at: Column, id_column: str, *, in_start: bool
) -> DataFrame:
    return replace_nan_with_null(df).select(
        *KEY,
        *VALUE_COLUMNS,
        received_at.alias("received_at"),
        F.col(id_column).alias("source_id"),
        F.lit(in_start).alias("in_start"),
    )
