"""Crime rates, yearly averages and the above-average label.

The average is the unweighted mean of row-level rates, not total crime divided by total population.
Every row with a non-null year is included, even duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.rates import flag_above, rate_per, rounded_mean
from panelwright.operators.schema import named
from panelwright.operators.skew import skew_aware_join, inline_if_small

RATE = "crime_per_hundred_thousand"
AVERAGE = "average_crime"
LABEL = "highercrime"
GAP = "crime_difference"


def crime_rate() -> Column:
    """Return an expression for crimes per 100,000 residents, rounded down."""
    return rate_per("crime", "population")


def gap() -> Column:
    """Return an expression for a labelled row's crime rate minus its group average."""
    return F.col(RATE) - F.col(AVERAGE)


def with_crime_rate(panel: DataFrame) -> DataFrame:
    """Drop rows with a null year and add the crime rate column."""
    return panel.filter(F.col("year").isNotNull()).withColumn(RATE, crime_rate())


def averages(rates: DataFrame, group_cols: Sequence[str] = ("year",)) -> DataFrame:
    """Return the count and rounded mean of the non-null crime rates in each group."""
    return rates.groupBy(*group_cols).agg(
        F.count(RATE).alias("rate_count"), rounded_mean(RATE).alias(AVERAGE)
    )


def label_against_baseline(
    rates: DataFrame, baselines: DataFrame, group_cols: Sequence[str] = ("year",)
) -> DataFrame:
    """Add the group average and above-average label, dropping rows whose group has no baseline."""
    unlabelled_df = rates.drop(AVERAGE, LABEL)
    label = flag_above(F.col(RATE), F.col(AVERAGE)).alias(LABEL)
    joined_df = skew_aware_join(
        unlabelled_df, baselines.select(*group_cols, AVERAGE), group_cols
    )
    return joined_df.select(*map(named, unlabelled_df.columns), AVERAGE, label)


def yearly_averages(panel: DataFrame) -> DataFrame:
    """Return the count and rounded mean of the non-null crime rates in each year."""
    return averages(with_crime_rate(panel))


def label_panel(panel: DataFrame) -> DataFrame:
    """Add the crime rate, yearly average and above-average label, dropping rows with a null year.

    The panel itself isn't shuffled: one scan computes the averages, which are broadcast-joined to a
    second scan.
    """
    return label_against_baseline(
        with_crime_rate(panel), inline_if_small(yearly_averages(panel))
    )


def last_year_forecast(panel: DataFrame) -> DataFrame:
    """Label each row and score it by its state's gap from the average in the previous year.

    This is the naive benchmark that a trained model has to beat. If the state has several rows in
    the previous calendar year, the largest gap is used. Rows with no state, no rate or no
    previous-year rate for their state are dropped.
    """
    rates = with_crime_rate(panel).select("row_id", "year", "state", RATE)
    baselines = inline_if_small(averages(rates))
    valid_df = rates.na.drop(subset=["state", RATE])
    next_year = F.try_add("year", F.lit(1)).alias("year")
    previous_rates = valid_df.groupBy("state", next_year).agg(
        F.max(RATE).alias("earlier_rate")
    )
    previous_baselines = baselines.select(
        next_year, F.col(AVERAGE).alias("earlier_average")
    )
    labelled_df = label_against_baseline(
        skew_aware_join(valid_df, previous_rates, ["state", "year"]), baselines
    )
    score = F.col("earlier_rate") - F.col("earlier_average")
    return (
        skew_aware_join(labelled_df, previous_baselines, "year")
        .withColumns({"score": score, "prediction": flag_above(score, 0)})
        .select("row_id", "year", "state", LABEL, "score", "prediction")
    )
