"""Build panel rows from observed time series or a wide-format archive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.dates import is_year_in
from panelwright.functions.numbers import whole_part
from panelwright.operators.missing import replace_nan_with_null
from panelwright.operators.reshape import join_tables, union_tables, wide_to_long
from panelwright.panel.measures import MEASURE_COLUMNS, MEASURES, PANEL_YEARS, Measure
from panelwright.panel.places import attach_code, attach_name
from panelwright.panel.series import pivot_measures_by_date
from panelwright.sources.workspace import checkpoint


@dataclass(frozen=True)
class PlaceSeries:
    """Current measure values for a selected set of places.

    A measure's required dates are all dates on which any selected place has a value. A place is
    complete for a measure if it has a value on every required date, so a gap outside the panel's
    years also excludes the place from the panel. Completeness is checked by counting each place's
    dates, which avoids a cross join of places and dates.
    """

    measures: Sequence[Measure]
    points: DataFrame
    required_dates: Mapping[Measure, int]
    observed_years: Mapping[Measure, frozenset[int]]

    @classmethod
    def gather(
        cls,
        observations: DataFrame,
        place_ids: DataFrame,
        measures: Sequence[Measure] = MEASURES,
    ) -> PlaceSeries:
        """Aggregate observations to one row per place and date in one scan, then checkpoint."""
        points = checkpoint(pivot_measures_by_date(observations, place_ids, measures))
        by_date = points.groupBy("date").agg(
            *[F.max(m.column).alias(m.column) for m in measures]
        )
        year = F.when(F.col("date").rlike(r"^[0-9]{4}\z"), F.col("date").cast("int"))
        date_stats = by_date.agg(
            *[
                F.struct(
                    F.count(m.column),
                    F.collect_set(F.when(F.isnotnull(m.column), year)),
                )
                for m in measures
            ]
        ).first()
        return cls(
            measures,
            points,
            {
                m: date_count
                for m, (date_count, _) in zip(measures, date_stats, strict=True)
            },
            {
                m: frozenset(years)
                for m, (_, years) in zip(measures, date_stats, strict=True)
            },
        )

    def absent_years(self, years: Sequence[int]) -> dict[str, list[int]]:
        """Return the requested years in which no place has a value, keyed by variable."""
        missing_by_variable = {
            m.variable: sorted(set(years) - self.observed_years[m])
            for m in self.measures
        }
        return {
            variable: missing
            for variable, missing in missing_by_variable.items()
            if missing
        }

    def panel(
        self,
        properties: DataFrame,
        codes: DataFrame | None = None,
        years: Sequence[int] = PANEL_YEARS,
    ) -> DataFrame:
        """Build one row per year, with name and map code, for each place complete in all measures.

        Places are joined by ID, so places that share a name stay separate and unnamed places are
        retained.
        """
        measure_cols = [measure.column for measure in self.measures]
        is_valid = reduce(
            and_, map(F.isnotnull, measure_cols), is_year_in(F.col("date"), years)
        )
        row_struct = F.struct(
            F.col("date").try_cast("int").alias("year"), *measure_cols
        )
        # Each place's collected list is bounded: at most one element per requested year.
        complete_places = (
            self.points.groupBy("place_id")
            .agg(
                reduce(and_, map(self._is_complete, self.measures)).alias("complete"),
                F.collect_list(F.when(is_valid, row_struct)).alias("rows"),
            )
            .filter("complete")
        )
        return (
            attach_code(attach_name(complete_places, properties), codes)
            .select("place_id", "state", "state_abbreviation", F.inline("rows"))
            .withColumns(
                {m.column: whole_part(m.column) for m in self.measures if m.is_count}
            )
            .select("place_id", "year", "state", *measure_cols, "state_abbreviation")
        )

    def wide(self, measure: Measure, properties: DataFrame) -> DataFrame:
        """Return `place_id`, `state` and one column per year for places complete in `measure`."""
        return _select_complete_series(self._wide_rows(properties), measure)

    def merged_on_name(self, properties: DataFrame) -> DataFrame:
        """Join the wide tables of all measures, using `state` as the only join key.

        This matches the layout of archives that have no IDs. Places that share a name are
        indistinguishable and cause join fan-out; `panel` doesn't have this limitation.
        """
        wide_df = checkpoint(self._wide_rows(properties))
        # Keep the IDs until after the joins so that salting can spread rows with a common name.
        id_cols = {measure: f"{measure.column}_place_id" for measure in self.measures}
        tables = [
            _select_complete_series(wide_df, m).withColumnRenamed(
                "place_id", id_cols[m]
            )
            for m in id_cols
        ]
        return join_tables(tables, on="state").drop(*id_cols.values())

    def _is_complete(self, measure: Measure) -> Column:
        return F.count(measure.column) == max(self.required_dates[measure], 1)

    def _wide_rows(self, properties: DataFrame) -> DataFrame:
        completeness_flags = [
            self._is_complete(m).alias(f"{m.column}_complete") for m in self.measures
        ]
        pivot_exprs = [
            F.max(F.when(F.col("date") == str(year), F.col(measure.column))).alias(name)
            for measure in self.measures
            for year, name in measure.wide_columns.items()
        ]
        return attach_name(
            self.points.groupBy("place_id").agg(*completeness_flags, *pivot_exprs),
            properties,
        )


def unpivot_archive(
    archive: DataFrame, years: Sequence[int] = PANEL_YEARS
) -> DataFrame:
    """Unpivot a wide archive to one panel row per input row and year, replacing NaN with null."""
    columns_by_prefix = {measure.prefix: measure.column for measure in MEASURES}
    long_df = wide_to_long(
        archive, ids=["state"], measures=columns_by_prefix, years=years
    )
    return replace_nan_with_null(long_df).select("year", "state", *MEASURE_COLUMNS)


def append_archive(
    panel: DataFrame, archive: DataFrame, years: Sequence[int] = PANEL_YEARS
) -> DataFrame:
    """Union the panel with an unpivoted wide archive, casting measures to double.

    Rows are not merged or deduplicated.
    """
    cast_df = panel.withColumns(
        {name: F.col(name).cast("double") for name in MEASURE_COLUMNS}
    )
    return union_tables(
        [replace_nan_with_null(cast_df), unpivot_archive(archive, years)]
    )


def _select_complete_series(wide_df: DataFrame, measure: Measure) -> DataFrame:
    complete_df = wide_df.filter(F.col(f"{measure.column}_complete"))
    return complete_df.select("place_id", "state", *measure.wide_columns.values())
