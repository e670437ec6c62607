"""Train and save a model, and use the saved model to score incoming updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.jobs.panel_io import PanelSource, read_panel
from panelwright.model.experiment import Experiment
from panelwright.model.features import NUMERIC_FEATURES, index_states, is_model_row
from panelwright.model.logistic import (
    FULL_RIDGE,
    SCORED,
    SCORE_COLUMNS,
    LogisticModel,
    Penalty,
)
from panelwright.model.training import fit_logistic
from panelwright.model.tuning import DEFAULT_GRID
from panelwright.operators.missing import replace_nan_with_null
from panelwright.panel.labels import label_panel
from panelwright.sources.actions import run_concurrently
from panelwright.sources.versions import publish


def save_model(
    spark: SparkSession,
    source: PanelSource,
    model_folder: str,
    penalty: Penalty = FULL_RIDGE,
) -> LogisticModel:
    """Fit a model on all eligible panel rows, and save it with its state indexes."""
    train_df = label_panel(read_panel(spark, source)).filter(is_model_row())
    model, states = run_concurrently(
        spark, lambda: fit_logistic(train_df, penalty), lambda: index_states(train_df)
    )
    model.save(model_folder, states)
    return model


def save_tuned_model(
    spark: SparkSession,
    source: PanelSource,
    model_folder: str,
    grid: Sequence[Penalty] = DEFAULT_GRID,
) -> LogisticModel:
    """Tune on a panel's training set, and save the refitted best model with its state indexes."""
    experiment = Experiment(read_panel(spark, source))
    search, encoding = run_concurrently(
        spark, lambda: experiment.search(grid), experiment.fit_encoding
    )
    search.best_model.save(model_folder, encoding.states)
    return search.best_model


def score_updates(
    updates: DataFrame, model_folder: str, output: str
) -> dict[str, DataFrame]:
    """Publish each distinct update to `scored`, or to `unscored` with the reason in `status`.

    Both tables include the update's features and the model's penalty. Only the saved model is
    required, not the training data.
    """
    spark = updates.sparkSession
    model = LogisticModel.load(spark, model_folder)
    id_cols = ("update_id", "year", "state")
    deduped_df = replace_nan_with_null(
        updates.select(*id_cols, *NUMERIC_FEATURES)
    ).distinct()
    results = model.score_known_states(deduped_df).select(
        *deduped_df.columns, "status", *SCORE_COLUMNS, *model.penalty.columns()
    )
    is_scored = F.col("status") == SCORED
    tables = {
        "scored": results.filter(is_scored),
        "unscored": results.filter(~is_scored),
    }
    return publish(spark, output, tables)
