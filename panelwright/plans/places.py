"""Queries on the place graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.panel import places, regions
from panelwright.plans.shared import CURRENT_VALUES_SQL, NAMES_SQL, RATE_SQL, YEARLY_SQL
from panelwright.sources.tables import read_table


def places_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states that are direct children of each country."""
    places_df = read_table(spark, data_dir, "places")
    return places.places_in(
        places_df, "State", parents=places.place_ids(places_df, "Country")
    )


PLACES_IN_SQL = """
SELECT DISTINCT parent_id, place_id FROM places
WHERE place_type = 'State'
  AND parent_id IN (SELECT place_id FROM places WHERE place_type = 'Country')
"""


def property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered list of values and its first item for each place and property."""
    return places.collect_property_values(
        read_table(spark, data_dir, "place_properties")
    )


PROPERTY_VALUES_SQL = """
SELECT place_id, property, list(value ORDER BY position) AS value_list,
       count(*)::INT AS item_count, value_list[1] AS first_item
FROM (SELECT DISTINCT * FROM place_properties) GROUP BY place_id, property
"""


def state_names_and_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's first listed name and the matching abbreviation."""
    states_df = places.place_ids(read_table(spark, data_dir, "places"), "State")
    named_df = places.attach_name(
        states_df, read_table(spark, data_dir, "place_properties")
    )
    return places.attach_code(named_df, read_table(spark, data_dir, "state_codes"))


STATE_NAMES_AND_CODES_SQL = f"""
WITH {NAMES_SQL}
SELECT DISTINCT place_id, name AS state, code AS state_abbreviation
FROM places LEFT JOIN names USING (place_id) LEFT JOIN state_codes USING (name)
WHERE place_type = 'State'
"""


def place_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestors of each place, with the shortest path length to each."""
    return places.ancestors(read_table(spark, data_dir, "places"))


_ANCESTORS_SQL = """ancestors(place_id, ancestor_id, depth) USING KEY (place_id, ancestor_id) AS (
    SELECT DISTINCT place_id, parent_id, 1 FROM places WHERE place_id <> parent_id
    UNION ALL
    SELECT DISTINCT last.place_id, link.parent_id, last.depth + 1
    FROM ancestors last JOIN places link ON link.place_id = last.ancestor_id
    ANTI JOIN recurring.ancestors known
        ON known.place_id = last.place_id AND known.ancestor_id = link.parent_id
    WHERE link.parent_id <> last.place_id
)"""

PLACE_ANCESTORS_SQL = f"WITH RECURSIVE {_ANCESTORS_SQL} SELECT * FROM ancestors"


def rollup_city_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up city population and crime counts to every ancestor place, by year."""
    return regions.roll_up_cities(
        read_table(spark, data_dir, "places"),
        read_table(spark, data_dir, "observations"),
    )


ROLLUP_CITY_CRIME_SQL = f"""
WITH RECURSIVE {_ANCESTORS_SQL}, {CURRENT_VALUES_SQL}, {YEARLY_SQL},
sums AS (
    SELECT ancestor_id, year, count(*) AS city_count,
           sum(trunc(population)::BIGINT)::BIGINT AS population,
           sum(trunc(crime)::BIGINT)::BIGINT AS crime
    FROM yearly JOIN ancestors USING (place_id)
    WHERE population IS NOT NULL AND crime IS NOT NULL
      AND place_id IN (SELECT place_id FROM places WHERE place_type = 'City')
    GROUP BY ancestor_id, year
)
SELECT *, {RATE_SQL} AS crime_per_hundred_thousand FROM sums
"""


def label_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each county by whether its crime rate exceeds its state's yearly county average."""
    return regions.label_counties(
        read_table(spark, data_dir, "places"),
        read_table(spark, data_dir, "observations"),
    )


LABEL_COUNTIES_SQL = f"""
WITH {CURRENT_VALUES_SQL}, {YEARLY_SQL},
counties AS (
    SELECT DISTINCT parent_id AS state_id, place_id FROM places
    WHERE place_type = 'County'
      AND parent_id IN (SELECT place_id FROM places WHERE place_type = 'State')
)
SELECT state_id, place_id, year, {RATE_SQL} AS crime_per_hundred_thousand,
       round(avg({RATE_SQL}) OVER (PARTITION BY state_id, year)) AS average_crime,
       if(crime_per_hundred_thousand > average_crime, 1, 0)::DOUBLE AS highercrime
FROM counties JOIN yearly USING (place_id) WHERE population IS NOT NULL AND crime IS NOT NULL
"""
