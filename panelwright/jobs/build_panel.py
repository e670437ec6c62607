"""Build the complete place-by-year panel, with place names and codes, and save it as CSV."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelwright.jobs.panel_io import write_panel_csv
from panelwright.operators.schema import require_columns
from panelwright.panel.assembly import PlaceSeries
from panelwright.panel.measures import MEASURES, PANEL_YEARS, Measure
from panelwright.panel.places import place_ids
from panelwright.sources.actions import run_concurrently
from panelwright.sources.tables import table_path
from panelwright.sources.versions import Version
from panelwright.sources.workspace import checkpoint

log = logging.getLogger(__name__)

_REQUIRED_COLUMNS = {
    "places": {"place_id": "text", "place_type": "text", "parent_id": "text"},
    "place_properties": {
        "place_id": "text",
        "property": "text",
        "position": "number",
        "value": "text",
    },
    "observations": {
        "place_id": "text",
        "variable": "text",
        "date": "text",
        "value": "number",
        "fetched_at": "timestamp",
    },
    "state_codes": {"name": "text", "code": "text"},
}


@dataclass(frozen=True)
class PanelInputs:
    """Input tables for building a panel. `state_codes` defaults to US postal codes.

    `paths` holds the table locations, so a restarted job can detect changed inputs.
    """

    places: DataFrame
    place_properties: DataFrame
    observations: DataFrame
    state_codes: DataFrame | None = None
    paths: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for name, expected_types in _REQUIRED_COLUMNS.items():
            if (df := getattr(self, name)) is not None:
                require_columns(df, expected_types, table=name)

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, *, us_codes: bool = False
    ) -> PanelInputs:
        """Read the tables with their stored schemas, so missing columns are detected."""
        names = [
            name for name in _REQUIRED_COLUMNS if name != "state_codes" or not us_codes
        ]
        paths = [table_path(data_dir, name) for name in names]
        tables = run_concurrently(
            spark, *[partial(spark.read.parquet, path) for path in paths]
        )
        return cls(*tables, paths=tuple(paths))


@dataclass(frozen=True)
class BuiltPanel:
    """The panel, its saved version and, per variable, the requested years with no data at all."""

    rows: DataFrame
    version: Version
    absent_years: dict[str, list[int]]


def build_panel(
    inputs: PanelInputs,
    output: str,
    *,
    parent: str,
    place_type: str = "State",
    measures: Sequence[Measure] = MEASURES,
    years: Sequence[int] = PANEL_YEARS,
) -> BuiltPanel:
    """Build the panel for the direct children of `parent` with the given place type.

    See `PlaceSeries` for the completeness criteria. Rerunning overwrites the output.
    """
    selected_ids = place_ids(inputs.places, place_type, parent=parent)
    series = PlaceSeries.gather(inputs.observations, selected_ids, measures)
    absent_years = series.absent_years(years)
    for variable, absent in absent_years.items():
        log.warning(
            "%s has no value in %s, so the panel lacks these years", variable, absent
        )
    panel = checkpoint(series.panel(inputs.place_properties, inputs.state_codes, years))
    return BuiltPanel(panel, write_panel_csv(panel, output), absent_years)
