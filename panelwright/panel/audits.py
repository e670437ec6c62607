"""Data quality checks that report invalid or missing panel data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.numbers import is_finite
from panelwright.operators.ordered import with_row_number
from panelwright.operators.skew import (
    skew_aware_join,
    apply_in_sized_partitions,
    apply_by_group_size,
    materialise_for_size_estimate,
)
from panelwright.panel.measures import MEASURE_COLUMNS, MEASURES, Measure
from panelwright.panel.places import attach_code, attach_name
from panelwright.panel.series import (
    POINT_KEY,
    SERIES_KEY,
    current_value,
    current_values,
    filter_by_measures,
    filter_by_places,
)
from panelwright.sources.workspace import checkpoint, materialise


def find_rule_violations(panel: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Return one (`row_id`, `rule`) row per rule violation. Valid rows produce no output."""
    key_cols = ["state", "year"]
    flagged_keys = (
        panel.na.drop(subset=key_cols)
        .groupBy(*key_cols)
        .agg((F.count("*") > 1).alias("repeated"))
    )
    duplicate_keys = materialise_for_size_estimate(flagged_keys.filter("repeated"))
    enriched_df = skew_aware_join(
        attach_code(panel, codes, name="known_code"), duplicate_keys, key_cols, "left"
    )
    known_code = F.col("known_code")
    rules = {
        "missing_key": F.col("year").isNull() | F.col("state").isNull(),
        "missing_measure": ~reduce(and_, map(is_finite, MEASURE_COLUMNS)),
        "bad_population": F.col("population") <= 0,
        "negative_crime": F.col("crime") < 0,
        "repeated_key": F.col("repeated"),
        "unknown_state": F.col("state").isNotNull() & known_code.isNull(),
        "wrong_code": known_code.isNotNull()
        & ~known_code.eqNullSafe(F.col("state_abbreviation")),
    }
    violations = F.array(
        *[F.when(is_violated, rule) for rule, is_violated in rules.items()]
    )
    return enriched_df.select("row_id", F.explode(violations).alias("rule")).na.drop(
        subset=["rule"]
    )


def audit_completeness(
    observations: DataFrame,
    place_ids: DataFrame,
    measures: Sequence[Measure] = MEASURES,
) -> DataFrame:
    """Report required and present date counts and the first missing date per place and variable.

    Row numbers are assigned in date order to each variable's required dates and to each place's own
    dates. The two sequences match up to the place's first gap, which locates it without enumerating
    every missing date.
    """
    filtered_df = filter_by_places(
        filter_by_measures(observations, measures), place_ids
    )
    present_points = checkpoint(
        current_values(filtered_df).na.drop(subset=["value"]).select(*POINT_KEY)
    )
    dates = present_points.select("variable", "date").distinct()
    dates = with_row_number(
        dates, keys=["variable"], order=["date"], name="date_number"
    )
    required_dates = materialise(dates, "required-dates")

    def count_series_dates(df: DataFrame, *, bounded: bool) -> DataFrame:
        numbered_df = with_row_number(
            df, keys=SERIES_KEY, order=["date"], name="own_number", bounded=bounded
        )
        return (
            skew_aware_join(numbered_df, required_dates, ["variable", "date"])
            .groupBy(*SERIES_KEY)
            .agg(
                F.count("*").alias("present_dates"),
                F.count_if(F.col("own_number") == F.col("date_number")).alias(
                    "date_number"
                ),
            )
        )

    variables = F.lit([measure.variable for measure in measures])
    series_counts = (
        place_ids.select("place_id", F.explode(variables).alias("variable"))
        .join(
            apply_by_group_size(present_points, SERIES_KEY, count_series_dates),
            list(SERIES_KEY),
            "left",
        )
        .na.fill(0, ["present_dates", "date_number"])
    )
    first_gaps = skew_aware_join(
        series_counts, required_dates, ["variable", "date_number"], "left"
    )
    # The broadcast table and each window partition are small: one row per measure.
    required_counts = required_dates.groupBy("variable").agg(
        F.count("*").alias("required_dates")
    )
    is_complete = F.count("date").over(Window.partitionBy("place_id")) == 0
    return first_gaps.join(F.broadcast(required_counts), "variable", "left").select(
        *SERIES_KEY,
        F.zeroifnull("required_dates").alias("required_dates"),
        "present_dates",
        F.col("date").alias("first_missing_date"),
        is_complete.alias("state_complete"),
    )


def coverage(
    observations: DataFrame, places: DataFrame, properties: DataFrame
) -> DataFrame:
    """Report each observed place's name, its data coverage and whether it is in the place graph."""

    def summarise_series(df: DataFrame, *, bounded: bool) -> DataFrame:
        # For non-skewed series, both aggregation levels share a single shuffle.
        points = df.groupBy(*POINT_KEY).agg(
            F.count("*").alias("rows"), current_value().alias("value")
        )
        date_with_value = F.when(F.col("value").isNotNull(), F.col("date"))
        return points.groupBy(*SERIES_KEY).agg(
            F.sum("rows").alias("row_count"),
            F.count("value").alias("value_count"),
            F.min(date_with_value).alias("first_date"),
            F.max(date_with_value).alias("last_date"),
        )

    place_stats = (
        apply_in_sized_partitions(observations, SERIES_KEY, summarise_series)
        .groupBy("place_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("variable").alias("variable_count"),
            F.zeroifnull(F.sum("value_count")).alias("value_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    listed_places = (
        places.select("place_id").distinct().withColumn("listed", F.lit(True))
    )
    return (
        attach_name(place_stats, properties, name="name")
        .join(listed_places, "place_id", "left")
        .na.fill(False, ["listed"])
        .select("place_id", "listed", "name", *place_stats.columns[1:])
    )
