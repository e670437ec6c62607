"""Build and publish the tables for a panel's charts, maps and model report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.jobs.panel_io import PanelSource, read_panel
from panelwright.model.experiment import Experiment
from panelwright.model.logistic import Penalty
from panelwright.model.tuning import DEFAULT_GRID
from panelwright.operators.evaluation import classification_metrics
from panelwright.operators.reshape import union_tables
from panelwright.panel import reports
from panelwright.panel.labels import AVERAGE, GAP, LABEL
from panelwright.panel.measures import SNAPSHOT_YEARS
from panelwright.sources.actions import run_concurrently
from panelwright.sources.versions import publish

# Maps each report type to its (item, x, y) chart columns.
_AXES = {
    "trend": (None, "year", AVERAGE),
    "change": (None, "year", "crime_pct_change"),
    "above": ("state_abbreviation", "year", LABEL),
    "gap": ("state_abbreviation", "year", GAP),
    "roc": (None, "fpr", "tpr"),
    "coefficients": ("name", "idx", "coefficient"),
    "metrics": ("name", None, "value"),
}


def publish_reports(
    spark: SparkSession,
    source: PanelSource,
    folder: str,
    *,
    map_years: Sequence[int] = SNAPSHOT_YEARS,
    grid: Sequence[Penalty] = DEFAULT_GRID,
) -> dict[str, DataFrame]:
    """Overwrite the reports in a folder, one table per report, and return them by name.

    `trend` and `change` are sorted by year, and each map year has `above_<year>` and `gap_<year>`.
    `roc` and `coefficients` describe the tuned model on the training set. `metrics` evaluates the
    untuned model on the test set.
    """
    experiment = Experiment(read_panel(spark, source))
    search, encoding = run_concurrently(
        spark, lambda: experiment.search(grid), experiment.fit_encoding
    )
    averages = experiment.averages
    tables = {
        "trend": reports.trend(averages),
        "change": reports.yearly_change(averages),
    }
    for year in map_years:
        year_df = experiment.labelled.filter(F.col("year") == year)
        tables[f"above_{year}"] = reports.above_average_map(year_df)
        tables[f"gap_{year}"] = reports.gap_map(year_df)
    metrics = classification_metrics(
        search.untuned_model.score(experiment.test), label=LABEL
    )
    tables["roc"] = experiment.training_roc(search.best_model)
    tables["coefficients"] = search.best_model.coefficients(encoding)
    tables["metrics"] = metrics.unpivot([], None, "name", "value")
    return publish(spark, folder, tables)


def build_chart_data(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports into one table of `report`, `item`, `x` and `y` for a charting tool."""

    def select_points(report: str, df: DataFrame) -> DataFrame:
        item, x, y = (
            F.col(name) if name else F.lit(None) for name in _AXES[report.split("_")[0]]
        )
        return df.select(
            F.lit(report).alias("report"),
            item.cast("string").alias("item"),
            x.cast("double").alias("x"),
            y.cast("double").alias("y"),
        )

    return union_tables([select_points(report, df) for report, df in tables.items()])
