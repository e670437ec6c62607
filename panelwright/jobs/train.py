"""Label a panel, fit, cross-validate and tune a logistic regression, and report its metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelwright.jobs.panel_io import PanelSource, read_panel
from panelwright.model.experiment import Experiment, Search, aucs_by_split
from panelwright.model.features import NUMERIC_FEATURES
from panelwright.model.logistic import (
    SCORE_COLUMNS,
    Penalty,
    unpivot_scores,
    score_models_wide,
)
from panelwright.model.splits import TEST, TRAIN, SplitConfig, select_test_rows
from panelwright.model.tuning import DEFAULT_GRID, build_candidate_table
from panelwright.operators.evaluation import confusion_matrix
from panelwright.panel.labels import AVERAGE, LABEL, RATE
from panelwright.sources.actions import run_concurrently
from panelwright.sources.literals import literal_table
from panelwright.sources.versions import publish
from panelwright.sources.workspace import materialise

_INPUT_COLUMNS = ("row_id", "year", "state", *NUMERIC_FEATURES, RATE, AVERAGE, LABEL)
_MODELS = ("default", "best")


def train_and_evaluate(
    spark: SparkSession,
    source: PanelSource,
    output: str,
    *,
    grid: Sequence[Penalty] = DEFAULT_GRID,
    split: SplitConfig | None = None,
) -> dict[str, DataFrame]:
    """Publish a one-row training `summary` and its detail tables, and return them by name.

    The detail tables are `set_aside`; the untuned model's `default_coefficients`,
    `default_predictions`, `default_confusion` and `default_folds`; all `candidates`; and the best
    model's `best_predictions`. Predictions include their input columns and cover the test set,
    which is held out from fitting and model selection. The best model is also saved, so `output`
    can be loaded as a model.
    """
    experiment = Experiment(read_panel(spark, source), split)
    search, counts, encoding = run_concurrently(
        spark,
        lambda: experiment.search(grid),
        experiment.count_rows,
        experiment.fit_encoding,
    )
    scored = materialise(_build_predictions(experiment, search), "scores")
    default_auc, best_auc = aucs_by_split(unpivot_scores(scored, _MODELS), _MODELS)
    summary = {
        "model_rows bigint": counts.model,
        "train_rows bigint": counts.train,
        "test_rows bigint": counts.test,
        "set_aside_rows bigint": counts.set_aside,
        "feature_count bigint": encoding.width,
        "candidates int": len(grid),
        "default_test_auc double": default_auc[TEST],
        "default_cv_auc double": search.untuned.mean_auc,
        "best_reg_param double": search.best.penalty.reg_param,
        "best_elastic_net double": search.best.penalty.elastic_net,
        "best_cv_auc double": search.best.mean_auc,
        "best_train_auc double": best_auc[TRAIN],
        "best_test_auc double": best_auc[TEST],
    }
    test_df = select_test_rows(scored)
    predictions = {
        name: unpivot_scores(test_df, [name]).select(*_INPUT_COLUMNS, *SCORE_COLUMNS)
        for name in _MODELS
    }
    tables = {
        "summary": literal_table(spark, [list(summary.values())], ", ".join(summary)),
        "set_aside": experiment.set_aside,
        "default_coefficients": search.untuned_model.parameters(encoding),
        "default_predictions": predictions["default"],
        "default_confusion": confusion_matrix(predictions["default"], label=LABEL),
        "default_folds": experiment.fold_table(
            search.untuned, counts, default_auc[TEST]
        ),
        "candidates": build_candidate_table(spark, search.candidates),
        "best_predictions": predictions["best"],
    }
    return publish(spark, output, tables | search.best_model.tables(encoding.states))


def publish_predictions(
    spark: SparkSession,
    source: PanelSource,
    output: str,
    *,
    grid: Sequence[Penalty] = DEFAULT_GRID,
) -> dict[str, DataFrame]:
    """Publish `predictions` for review: each eligible row's inputs, split, and untuned and tuned
    model scores. Rows missing a year or a feature are counted and written to `set_aside`.
    """
    experiment = Experiment(read_panel(spark, source))
    search, _ = run_concurrently(
        spark, lambda: experiment.search(grid), experiment.count_rows
    )
    tables = {
        "predictions": _build_predictions(experiment, search),
        "set_aside": experiment.set_aside,
    }
    return publish(spark, output, tables)


def _build_predictions(experiment: Experiment, search: Search) -> DataFrame:
    models = dict(zip(_MODELS, (search.untuned_model, search.best_model), strict=True))
    score_cols = [f"{name}_{score}" for name in _MODELS for score in SCORE_COLUMNS]
    return score_models_wide(experiment.rows, models).select(
        *_INPUT_COLUMNS, "split", *score_cols
    )
