"""Hierarchy, name and map code lookups on the place graph. All string comparisons are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.postal_codes import us_postal_code
from panelwright.operators.closure import transitive_closure
from panelwright.operators.skew import (
    skew_aware_join,
    salted_join,
    materialise_for_size_estimate,
)
from panelwright.sources.workspace import materialise


def place_ids(
    places: DataFrame, place_type: str, *, parent: str | None = None
) -> DataFrame:
    """Return the distinct `place_id`s of a type, optionally only direct children of `parent`."""
    filtered_df = places.filter(F.col("place_type") == place_type)
    if parent is not None:
        filtered_df = filtered_df.filter(F.col("parent_id") == parent)
    return filtered_df.select("place_id").distinct()


def places_in(places: DataFrame, place_type: str, *, parents: DataFrame) -> DataFrame:
    """Return distinct (`parent_id`, `place_id`) for places of a type directly inside `parents`."""
    edges = places.filter(F.col("place_type") == place_type).select(
        "parent_id", "place_id"
    )
    parent_ids = materialise_for_size_estimate(
        parents.select(F.col("place_id").alias("parent_id"))
    )
    return skew_aware_join(edges, parent_ids, "parent_id", "left_semi").distinct()


def ancestors(places: DataFrame) -> DataFrame:
    """Return (`place_id`, `ancestor_id`, `depth`) for ancestors at any depth, allowing cycles."""
    edges = places.withColumnRenamed("parent_id", "ancestor_id")
    return transitive_closure(edges, source="place_id", target="ancestor_id")


def ancestors_of(places: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return (`place_id`, `ancestor_id`) pairs for the places in `selected_ids`.

    Most places are leaf nodes, so the transitive closure is computed only for non-leaf places.
    """
    edges = places.select("place_id", "parent_id").distinct()
    parent_ids = edges.select(F.col("parent_id").alias("place_id")).distinct()
    parent_ancestors = ancestors(
        edges.join(parent_ids, "place_id", "left_semi")
    ).select(F.col("place_id").alias("parent_id"), "ancestor_id")
    direct_parents = materialise(
        edges.join(selected_ids, "place_id", "left_semi"), "direct-parents"
    )
    return (
        salted_join(direct_parents, parent_ancestors, "parent_id")
        .drop("parent_id")
        .unionByName(direct_parents.withColumnRenamed("parent_id", "ancestor_id"))
        .filter(F.col("place_id") != F.col("ancestor_id"))
        .distinct()
    )


def collect_property_values(properties: DataFrame) -> DataFrame:
    """Return `value_list` (by position), `item_count` and `first_item` per place and property.

    Each list is a single array value, so it must fit in one row; duplicate entries are dropped
    before the shuffle. If only the first name is needed, `get_primary_names` avoids building a list.
    """
    sorted_items = F.sort_array(F.collect_set(F.struct("position", "value")))
    return (
        properties.groupBy("place_id", "property")
        .agg(sorted_items["value"].alias("value_list"))
        .withColumns(
            {"item_count": F.size("value_list"), "first_item": F.get("value_list", 0)}
        )
    )


def get_primary_names(properties: DataFrame, *, name: str = "name") -> DataFrame:
    """Return the name at the lowest position, even if null, for each place with a name property."""
    return (
        properties.filter(F.col("property") == "name")
        .groupBy("place_id")
        .agg(F.min_by("value", "position").alias(name))
    )


def attach_name(
    df: DataFrame, properties: DataFrame, *, name: str = "state"
) -> DataFrame:
    """Add the primary name to a DataFrame with one row per place. Unnamed places get null."""
    return df.join(get_primary_names(properties, name=name), "place_id", "left")


def attach_code(
    df: DataFrame, codes: DataFrame | None = None, *, name: str = "state_abbreviation"
) -> DataFrame:
    """Add the map code for each row's `state`, or null if unmatched.

    US postal codes are used if `codes` is not provided.
    """
    if codes is None:
        return df.withColumn(name, us_postal_code("state"))
    code_lookup = codes.select(F.col("name").alias("state"), F.col("code").alias(name))
    return skew_aware_join(df, code_lookup, "state", "left").select(*df.columns, name)


def find_name_collisions(places: DataFrame, properties: DataFrame) -> DataFrame:
    """Find names shared by places of the same type, with the place count and min and max ID."""
    place_types = places.select("place_id", "place_type").na.drop().distinct()
    return (
        place_types.join(get_primary_names(properties).na.drop(), "place_id")
        .groupBy("place_type", "name")
        .agg(
            F.count("*").alias("place_count"),
            F.min("place_id").alias("first_place_id"),
            F.max("place_id").alias("last_place_id"),
        )
        .filter(F.col("place_count") > 1)
    )
