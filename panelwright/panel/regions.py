"""County and city crime metrics, computed directly from observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.numbers import whole_part
from panelwright.operators.skew import skew_aware_join
from panelwright.panel.labels import RATE, averages, crime_rate, label_against_baseline
from panelwright.panel.measures import CRIME, PANEL_YEARS, POPULATION
from panelwright.panel.places import ancestors_of, place_ids, places_in
from panelwright.panel.series import pivot_measures_by_year
from panelwright.sources.workspace import checkpoint, materialise


def label_counties(
    places: DataFrame, observations: DataFrame, years: Sequence[int] = PANEL_YEARS
) -> DataFrame:
    """Label each county and year against the average county crime rate in its state.

    A county that belongs to two states is included in both.
    """
    counties = places_in(places, "County", parents=place_ids(places, "State"))
    county_rates = checkpoint(
        skew_aware_join(
            counties, _get_population_and_crime(observations, years), "place_id"
        ).select(
            F.col("parent_id").alias("state_id"),
            "place_id",
            "year",
            crime_rate().alias(RATE),
        )
    )
    group_cols = ["state_id", "year"]
    return label_against_baseline(
        county_rates, averages(county_rates, group_cols), group_cols
    )


def roll_up_cities(
    places: DataFrame, observations: DataFrame, years: Sequence[int] = PANEL_YEARS
) -> DataFrame:
    """Aggregate reporting cities into a city count, totals and crime rate per ancestor and year.

    Each city is counted once per ancestor, even if multiple paths connect them.
    """
    # There is one row per place and year, so the join key isn't skewed.
    city_stats = _get_population_and_crime(observations, years).join(
        place_ids(places, "City"), "place_id", "left_semi"
    )
    city_stats = materialise(city_stats, "city-reports")
    city_ancestors = ancestors_of(places, city_stats.select("place_id").distinct())
    return (
        city_ancestors.join(city_stats, "place_id")
        .groupBy("ancestor_id", "year")
        .agg(
            F.count("*").alias("city_count"),
            F.sum(whole_part("population")).alias("population"),
            F.sum(whole_part("crime")).alias("crime"),
        )
        .withColumn(RATE, crime_rate())
    )


def _get_population_and_crime(
    observations: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return current population and crime values per place and year, where both are non-null."""
    return (
        pivot_measures_by_year(observations, [POPULATION, CRIME], years)
        .drop("updated_at")
        .na.drop()
    )
