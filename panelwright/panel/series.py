"""Build time series from raw observations.

A data point is keyed by place, variable and date. It may be fetched many times, and its current
value comes from the latest fetch. If that value is null or non-finite, earlier values are treated
as withdrawn.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.dates import is_year_in
from panelwright.functions.numbers import finite
from panelwright.functions.rates import relative_change
from panelwright.operators.ordered import with_previous_value
from panelwright.operators.skew import (
    skew_aware_join,
    fits_broadcast,
    apply_in_sized_partitions,
    apply_by_group_size,
    materialise_for_size_estimate,
)
from panelwright.panel.measures import Measure

SERIES_KEY = ("place_id", "variable")
POINT_KEY = (*SERIES_KEY, "date")


def current_value(condition: Column | None = None) -> Column:
    """Return an aggregate for the latest fetched value, optionally filtered by `condition`."""
    fetched_at = (
        F.col("fetched_at")
        if condition is None
        else F.when(condition, F.col("fetched_at"))
    )
    return F.max_by(finite("value"), fetched_at)


def current_values(observations: DataFrame) -> DataFrame:
    """Deduplicate to one row per data point with its current `value`, or null if it has none."""
    return apply_in_sized_partitions(
        observations, SERIES_KEY, lambda df, bounded: _get_latest_points(df)
    )


def _get_latest_points(df: DataFrame) -> DataFrame:
    return df.groupBy(*POINT_KEY).agg(current_value().alias("value"))


def filter_by_measures(
    observations: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Filter observations to the given measures."""
    return observations.filter(
        F.col("variable").isin([measure.variable for measure in measures])
    )


def filter_by_places(observations: DataFrame, place_ids: DataFrame) -> DataFrame:
    """Filter observations to the given places."""
    return skew_aware_join(
        observations, materialise_for_size_estimate(place_ids), "place_id", "left_semi"
    )


def measure_aggregates(measures: Sequence[Measure]) -> list[Column]:
    """Return an aggregate for each measure's current value within a place and date group."""
    return [
        current_value(F.col("variable") == m.variable).alias(m.column) for m in measures
    ]


def pivot_measures_by_date(
    observations: DataFrame, place_ids: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Pivot to one row per selected place and date, with a column per measure, in a single scan.

    If the IDs are too large to broadcast, they are joined after aggregation has removed the skew.
    """
    selected_ids = materialise_for_size_estimate(place_ids)
    filtered_df = filter_by_measures(observations, measures)
    if can_broadcast := fits_broadcast(selected_ids):
        filtered_df = filtered_df.join(
            F.broadcast(selected_ids), "place_id", "left_semi"
        )
    points = filtered_df.groupBy("place_id", "date").agg(*measure_aggregates(measures))
    return (
        points if can_broadcast else points.join(selected_ids, "place_id", "left_semi")
    )


def pivot_measures_by_year(
    observations: DataFrame, measures: Sequence[Measure], years: Sequence[int]
) -> DataFrame:
    """Pivot to one row per place and year, with a column per measure and `updated_at`.

    Measures with no current value are null. A single aggregation selects the latest fetch and
    pivots, so this also works on streaming DataFrames.
    """
    return (
        filter_by_measures(observations, measures)
        .filter(is_year_in(F.col("date"), years))
        .groupBy("place_id", F.col("date").try_cast("int").alias("year"))
        .agg(*measure_aggregates(measures), F.max("fetched_at").alias("updated_at"))
    )


def pivot_years(
    observations: DataFrame, columns_by_year: Mapping[int, str]
) -> DataFrame:
    """Pivot current values to one row per series and a column per year, dropping all-null series."""
    pivot_exprs = [
        current_value(F.col("date") == str(y)).alias(name)
        for y, name in columns_by_year.items()
    ]
    return (
        observations.filter(is_year_in(F.col("date"), columns_by_year))
        .groupBy(*SERIES_KEY)
        .agg(*pivot_exprs)
        .na.drop("all", subset=list(columns_by_year.values()))
    )


def pct_change(observations: DataFrame) -> DataFrame:
    """Return each data point's current `value` and fractional `pct_change` from the previous date.

    Dates are sorted lexicographically. Null values are forward-filled when computing the change, so
    100, null, 150, 0, 5 give null, 0, 0.5, -1, null.
    """

    def compute_changes(df: DataFrame, *, bounded: bool) -> DataFrame:
        # For non-skewed series, the aggregation and the window share a single shuffle.
        points = _get_latest_points(df)
        return with_previous_value(
            points,
            keys=SERIES_KEY,
            order="date",
            value="value",
            name="previous",
            bounded=bounded,
        ).select(
            *POINT_KEY,
            "value",
            relative_change(F.coalesce("value", "previous"), "previous").alias(
                "pct_change"
            ),
        )

    return apply_in_sized_partitions(observations, SERIES_KEY, compute_changes)


def fill_gaps(observations: DataFrame) -> DataFrame:
    """Return a `value` for every `year` from each series' first to last non-null current value.

    Missing years are linearly interpolated and flagged as `filled`, so 10 in 2011 and 40 in 2014
    give 20 and 30. Only four-digit dates are used, so a series has at most 10,000 points.
    """
    yearly_observations = observations.filter(F.col("date").rlike(r"^[0-9]{4}\z"))
    known_point = F.struct(F.col("date").try_cast("int").alias("year"), "value")
    next_point = F.lead("known").over(Window.partitionBy(*SERIES_KEY).orderBy("date"))
    start = F.col("known")
    end = F.col("next")
    year = F.col("year")
    years = F.sequence(start["year"], F.coalesce(end["year"] - 1, start["year"]))
    year_span = end["year"] - start["year"]
    # Divide each endpoint before subtracting to avoid overflow on very large values.
    slope = end["value"] / year_span - start["value"] / year_span
    interpolated_value = start["value"] + slope * (year - start["year"])
    is_filled = year > start["year"]
    value = F.when(is_filled, interpolated_value).otherwise(start["value"])

    def interpolate(df: DataFrame, *, bounded: bool) -> DataFrame:
        points = _get_latest_points(df).na.drop()
        return (
            points.withColumn("known", known_point)
            .withColumn("next", next_point)
            .withColumn("year", F.explode(years))
            .select(
                *SERIES_KEY, "year", value.alias("value"), is_filled.alias("filled")
            )
        )

    return apply_in_sized_partitions(yearly_observations, SERIES_KEY, interpolate)


def find_revisions(observations: DataFrame) -> DataFrame:
    """Find value changes between consecutive fetches, tagged as supplied, withdrawn or revised."""

    def with_previous_fetch(df: DataFrame, *, bounded: bool) -> DataFrame:
        fetch = F.struct("fetched_at", finite("value").alias("value"))
        # Duplicate fetches never register as changes, so only hot keys need deduplicating first.
        fetches = (df if bounded else df.distinct()).withColumn("fetch", fetch)
        return with_previous_value(
            fetches,
            keys=POINT_KEY,
            order="fetched_at",
            value="fetch",
            name="earlier",
            bounded=bounded,
        )

    old_value = F.col("earlier.value")
    new_value = F.col("fetch.value")
    change_type = (
        F.when(old_value.isNull(), "supplied")
        .when(new_value.isNull(), "withdrawn")
        .otherwise("revised")
    )
    return (
        apply_by_group_size(observations, POINT_KEY, with_previous_fetch)
        .filter(F.col("earlier").isNotNull() & ~old_value.eqNullSafe(new_value))
        .select(
            *POINT_KEY,
            "fetched_at",
            F.col("earlier.fetched_at").alias("previous_fetched_at"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
            change_type.alias("change"),
        )
    )
