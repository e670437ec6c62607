"""Label the states whose crime rate was above the national average for the year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.jobs.panel_io import PanelSource, read_panel
from panelwright.panel import labels
from panelwright.panel.labels import AVERAGE, LABEL, RATE
from panelwright.sources.versions import publish


def label_panel(
    spark: SparkSession, source: PanelSource, output: str | None = None
) -> DataFrame:
    """Validate and label a panel. If `output` is set, publish the result there as `labels`."""
    panel = read_panel(spark, source, measures=("population", "crime"))
    labelled = labels.label_panel(panel).select(
        "row_id", "year", "state", "population", "crime", RATE, AVERAGE, LABEL
    )
    return (
        labelled
        if output is None
        else publish(spark, output, {"labels": labelled})["labels"]
    )
