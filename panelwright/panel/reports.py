"""Reporting tables for the panel's charts, maps and dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.rates import (
    flag_above,
    relative_change,
    rounded_mean,
    unrounded_rate,
)
from panelwright.operators.skew import skew_aware_join, inline_if_small
from panelwright.panel.labels import (
    AVERAGE,
    GAP,
    LABEL,
    RATE,
    gap,
    label_panel,
    with_crime_rate,
)
from panelwright.panel.measures import SNAPSHOT_YEARS

_MAP_COLUMNS = ("row_id", "year", "state", "state_abbreviation")


def trend(averages: DataFrame) -> DataFrame:
    """Return the yearly averages sorted by year."""
    return averages.orderBy("year")


def yearly_change(averages: DataFrame) -> DataFrame:
    """Return each year's relative change from the previous non-null average, sorted by year.

    The change is a fraction. The first year and any year following an average of 0 are dropped.
    """
    # An unpartitioned window is safe here because the input has only one row per year.
    previous_average = F.lag(AVERAGE).over(Window.orderBy("year"))
    return (
        averages.na.drop(subset=[AVERAGE])
        .select(
            "year",
            AVERAGE,
            relative_change(AVERAGE, previous_average).alias("crime_pct_change"),
        )
        .na.drop()
        .orderBy("year")
    )


def label_years(panel: DataFrame, years: Sequence[int] = SNAPSHOT_YEARS) -> DataFrame:
    """Label the rows for `years`. Years are independent, so the others are filtered out first."""
    return label_panel(panel.filter(F.col("year").isin(list(years))))


def above_average_map(labelled_df: DataFrame) -> DataFrame:
    """Return each row's map code and whether its rate is above the yearly average."""
    return labelled_df.select(*_MAP_COLUMNS, LABEL)


def gap_map(labelled_df: DataFrame) -> DataFrame:
    """Return each row's map code and the signed difference of its rate from the yearly average."""
    return labelled_df.select(*_MAP_COLUMNS, gap().alias(GAP))


def compare_year_gaps(
    labelled_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return each state's gap from the average in two years, and whether it crossed the average.

    States without a gap value for both years are dropped. If a state has multiple rows for a year,
    the one with the highest `row_id` is used.
    """

    def get_gap_for_year(year: int) -> Column:
        return F.max_by(gap(), F.when(F.col("year") == year, F.col("row_id")))

    first_gap_col = f"difference_{first_year}"
    last_gap_col = f"difference_{last_year}"
    was_above = F.col(first_gap_col) > 0
    is_above = F.col(last_gap_col) > 0
    transition = (
        F.when(was_above & is_above, "stayed_above")
        .when(was_above, "fell")
        .when(is_above, "rose")
        .otherwise("stayed_below")
    )
    return (
        labelled_df.na.drop(subset=["state", RATE])
        .groupBy("state")
        .agg(
            get_gap_for_year(first_year).alias(first_gap_col),
            get_gap_for_year(last_year).alias(last_gap_col),
        )
        .na.drop()
        .withColumn("shift", transition)
    )


def top_rates_by_year(labelled_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` crime rates per year, breaking ties by lowest `row_id`.

    Spark applies the limit in every task before the shuffle, so no task receives a whole year.
    """
    rank_window = Window.partitionBy("year").orderBy(F.desc(RATE), "row_id")
    return (
        labelled_df.filter(F.col(RATE).isNotNull())
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= limit)
        .select("year", "rank", "row_id", "state", RATE, gap().alias(GAP))
    )


def summarise_states(labelled_df: DataFrame) -> DataFrame:
    """Summarise each state's row count, year coverage, years above average and mean gap."""
    state_year_stats = (
        labelled_df.filter(F.col("state").isNotNull())
        .groupBy("state", "year")
        .agg(
            F.count("*").alias("rows"),
            F.max(LABEL).alias(LABEL),
            F.sum(gap()).alias("gap_sum"),
            F.count(RATE).alias("rates"),
        )
    )
    return state_year_stats.groupBy("state").agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("year_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_if(F.col(LABEL) == 1.0).alias("years_above"),
        F.try_divide(F.sum("gap_sum"), F.sum("rates")).alias("mean_difference"),
    )


def compare_weighted_baseline(panel: DataFrame) -> DataFrame:
    """Return each year's unweighted average, pooled rate and count of rows above only one."""
    rates = with_crime_rate(panel).filter(F.col(RATE).isNotNull())
    baselines = rates.groupBy("year").agg(
        rounded_mean(RATE).alias(AVERAGE),
        F.sum("crime").alias("total_crime"),
        F.sum("population").alias("total_population"),
        unrounded_rate(F.sum("crime"), F.sum("population")).alias("pooled_rate"),
    )
    rate = F.col(RATE)
    labels_differ = flag_above(rate, F.col(AVERAGE)) != flag_above(
        rate, F.col("pooled_rate")
    )
    return (
        skew_aware_join(rates.select("year", RATE), inline_if_small(baselines), "year")
        .groupBy(*baselines.columns)
        .agg(F.count_if(labels_differ).alias("rows_disagreeing"))
    )
