"""Queries for feature encoding and for training, tuning and scoring with the classifier."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.jobs import predict as predict_job
from panelwright.jobs import publish_reports as report_job
from panelwright.jobs import score_updates as score_job
from panelwright.jobs import train as train_job
from panelwright.jobs.build_panel import PanelInputs
from panelwright.model import features, training
from panelwright.model.experiment import Experiment
from panelwright.model.logistic import FULL_RIDGE, NO_PENALTY, SCORE_COLUMNS
from panelwright.model.splits import TEST, TRAIN, SplitConfig
from panelwright.model.tuning import build_candidate_table
from panelwright.panel.labels import LABEL
from panelwright.plans.shared import HOME_COUNTRY, MODEL_ROWS_SQL
from panelwright.sources.actions import run_concurrently
from panelwright.sources.tables import read_table
from panelwright.sources.workspace import work_folder

LAST_TRAINING_YEAR = 2016

_ROW_COLUMNS = ("row_id", "year", "state", LABEL)


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_years")


def _read_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel(spark, data_dir).filter(features.is_model_row())


def _score_updates(
    spark: SparkSession, data_dir: str, save_fn: Callable[..., object]
) -> DataFrame:
    output_dir = work_folder(spark, "scores")
    save_fn(spark, _panel(spark, data_dir), f"{output_dir}/model")
    updates = read_table(spark, data_dir, "state_year_updates")
    tables = score_job.score_updates(
        updates, f"{output_dir}/model", f"{output_dir}/updates"
    )
    return tables["scored"].unionByName(tables["unscored"])


def index_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each state an index for one-hot encoding, in descending order of frequency."""
    return features.index_states(_read_model_rows(spark, data_dir))


_INDEXED_SQL = f"""{MODEL_ROWS_SQL},
indexed AS (
    SELECT state, count(*) AS row_count,
           row_number() OVER (ORDER BY count(*) DESC, state) - 1 AS state_index
    FROM model_rows GROUP BY state
),
sized AS (SELECT count(*) AS states FROM indexed)"""

INDEX_STATES_SQL = f"WITH {_INDEXED_SQL} SELECT * FROM indexed"


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model row's sparse feature vector in long format, one row per stored element."""
    experiment = Experiment(_panel(spark, data_dir))
    encoding, _ = run_concurrently(
        spark, experiment.fit_encoding, experiment.count_rows
    )
    return encoding.transform(experiment.rows)


ASSEMBLE_FEATURES_SQL = f"""
WITH {_INDEXED_SQL}
SELECT row_id, unnest([state_index, states, states + 1, states + 2]) AS idx,
       unnest([1, population, income, age]::DOUBLE[]) AS value, states + 3 AS width, highercrime
FROM model_rows JOIN indexed USING (state), sized
"""


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index, name and kind of every feature in the feature vector."""
    return (
        features.FeatureEncoding.fit(_read_model_rows(spark, data_dir))
        .names()
        .drop("state")
    )


FEATURE_NAMES_SQL = f"""
WITH {_INDEXED_SQL}
SELECT state_index AS idx, 'stateVector_' || state AS name, 'binary' AS kind FROM indexed
UNION ALL
SELECT states + unnest([0, 1, 2]), unnest(['Population', 'Income', 'Age']), 'numeric' FROM sized
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic train/test split of about 70/30, with three training folds."""
    split_df = SplitConfig().assign(_read_model_rows(spark, data_dir))
    return split_df.select("row_id", "year", "state", "split", "fold")


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the untuned model and return its coefficients and intercept."""
    experiment = Experiment(_panel(spark, data_dir))
    model, encoding, _ = run_concurrently(
        spark, experiment.fit, experiment.fit_encoding, experiment.count_rows
    )
    return model.parameters(encoding)


def score_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untuned model's margin, probability and prediction for every model row."""
    experiment = Experiment(_panel(spark, data_dir))
    scored_df = experiment.fit().score(experiment.rows)
    return scored_df.select(*_ROW_COLUMNS, "split", *SCORE_COLUMNS)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untuned model's AUC on each of three folds, and on the test set after a refit."""
    experiment = Experiment(_panel(spark, data_dir))
    search, counts = run_concurrently(
        spark, lambda: experiment.search([NO_PENALTY]), experiment.count_rows
    )
    (auc,) = experiment.split_aucs(search.untuned_model)
    return experiment.fold_table(search.untuned, counts, auc[TEST])


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank twelve regularisation settings by cross-validated AUC."""
    return build_candidate_table(spark, Experiment(_panel(spark, data_dir)).rank())


def score_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every model row with the refitted best model and add the AUC of the row's split."""
    experiment = Experiment(_panel(spark, data_dir))
    model = experiment.search().best_model
    (auc,) = experiment.split_aucs(model)
    split_auc = (
        F.when(F.col("split") == TRAIN, auc[TRAIN]).otherwise(auc[TEST]).cast("double")
    )
    return model.score(experiment.rows).select(
        *_ROW_COLUMNS,
        "split",
        *SCORE_COLUMNS,
        *model.penalty.columns(),
        split_auc.alias("split_auc"),
    )


def evaluate_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the metrics and AUC of the tuned and untuned models on each split."""
    experiment = Experiment(_panel(spark, data_dir))
    search = experiment.search()
    return experiment.evaluate(
        {"tuned": search.best_model, "untuned": search.untuned_model}
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics of the tuned and untuned models at each decision threshold."""
    experiment = Experiment(_panel(spark, data_dir))
    search = experiment.search()
    models = {"tuned": search.best_model, "untuned": search.untuned_model}
    return experiment.sweep_thresholds(models)


def best_model_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned model's ROC curve and AUC on the training set."""
    experiment = Experiment(_panel(spark, data_dir))
    return experiment.training_roc(experiment.search().best_model)


def named_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned model's coefficients by feature name."""
    experiment = Experiment(_panel(spark, data_dir))
    search, encoding = run_concurrently(
        spark, experiment.search, experiment.fit_encoding
    )
    model = search.best_model
    return model.coefficients(encoding).select(
        "*", F.lit(model.intercept).alias("intercept"), *model.penalty.columns()
    )


def forecast_later_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model on years through 2016 and score later years for out-of-time validation."""
    model_rows = Experiment(_panel(spark, data_dir)).rows
    is_train = F.col("year") <= LAST_TRAINING_YEAR
    model = training.fit_logistic(model_rows.filter(is_train), FULL_RIDGE)
    return model.score(model_rows.filter(~is_train)).select(
        *_ROW_COLUMNS, "probability", "prediction"
    )


def unseen_state_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model with entire states held out and score every model row.

    This shows how much the model's performance depends on state identity.
    """
    experiment = Experiment(_panel(spark, data_dir), SplitConfig(keys=("state",)))
    scored_df = experiment.fit(FULL_RIDGE).score(experiment.rows)
    return scored_df.select(*_ROW_COLUMNS, "split", "probability", "prediction")


def score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score updates with a saved and reloaded model; `status` explains any unscored rows."""
    scored_df = _score_updates(spark, data_dir, score_job.save_model)
    return scored_df.select(
        "update_id", "year", "state", "status", "probability", "prediction"
    )


def tune_and_score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the best grid search model and return each update with its features and scores."""
    return _score_updates(spark, data_dir, score_job.save_tuned_model)


def publish_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every model row's inputs with the scores from the untuned and tuned models."""
    output_dir = work_folder(spark, "predictions")
    return train_job.publish_predictions(spark, _panel(spark, data_dir), output_dir)[
        "predictions"
    ]


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job and return a single-row summary."""
    output_dir = work_folder(spark, "training")
    tables = train_job.train_and_evaluate(spark, _panel(spark, data_dir), output_dir)
    return tables["summary"].drop("set_aside_rows")


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all nine reports to a report directory and return their combined chart data."""
    output_dir = work_folder(spark, "reports")
    tables = report_job.publish_reports(spark, _panel(spark, data_dir), output_dir)
    return report_job.build_chart_data(tables)


def observations_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel from observations, label it and score it with a tuned model."""
    return predict_job.observations_to_predictions(
        PanelInputs.read(spark, data_dir),
        work_folder(spark, "predictions"),
        parent=HOME_COUNTRY,
    )
