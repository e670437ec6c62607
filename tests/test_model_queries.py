"""Model queries have no reference SQL, so they are tested against dense fits and each other."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pytest

from panelwright.model.features import NUMERIC_FEATURES
from panelwright.model.logistic import FULL_RIDGE, NO_PENALTY, Penalty
from panelwright.model.splits import SplitConfig
from panelwright.model.training import fit_logistic
from panelwright.plans import catalogue
from panelwright.plans.shared import MODEL_ROWS_SQL
from panelwright.sources.tables import read_table
from tests.brute_force import DenseLogisticObjective, pairwise_auc, sigmoid
from tests.comparison import assert_tables_equal, run_sql

QUERIES = catalogue()


@pytest.fixture(scope="module")
def result(spark, awkward_dir):
    """Return a function that runs a query on the edge-case tables and caches the result."""

    @cache
    def run_query(name: str) -> pd.DataFrame:
        pdf = QUERIES[name](spark, awkward_dir).toArrow().to_pandas()
        return pdf.sort_values(pdf.columns[0], kind="stable", ignore_index=True)

    return run_query


@pytest.fixture(scope="module")
def rows(awkward_dir, result):
    """Return the model rows labelled by the reference SQL, with their split and fold."""
    labelled = run_sql(
        awkward_dir, f"WITH {MODEL_ROWS_SQL} FROM model_rows ORDER BY row_id"
    )
    splits = result("train_test_split")
    assert labelled["row_id"].to_pylist() == splits.row_id.tolist()
    return labelled.to_pandas().assign(split=splits.split, fold=splits.fold)


@pytest.fixture(scope="module")
def train(rows):
    return rows[rows.split == "train"]


@pytest.fixture(scope="module")
def updates(awkward_dir, rows):
    """Return the deduplicated updates with their expected status and probability."""
    sql = "SELECT DISTINCT * FROM state_year_updates ORDER BY update_id"
    pdf = run_sql(awkward_dir, sql).to_pandas()
    is_complete = (
        np.isfinite(pdf[list(NUMERIC_FEATURES)]).all(axis=1) & pdf.state.notna()
    )
    is_seen = pdf.state.isin(rows.state)
    pdf["status"] = np.select(
        [~is_complete, ~is_seen], ["incomplete", "unseen_state"], "scored"
    )
    objective = DenseLogisticObjective(rows, FULL_RIDGE)
    is_scorable = is_complete & is_seen
    pdf.loc[is_scorable, "probability"] = objective.ridge_probabilities(
        pdf[is_scorable]
    )
    return pdf


def to_coefficient_vector(
    objective: DenseLogisticObjective, intercept: float, table: pd.DataFrame
) -> np.ndarray:
    """Convert named coefficients to a vector. Features unseen in training must have weight 0."""
    by_name = table.set_index("name").coefficient
    names = [
        *[f"stateVector_{state}" for state in objective.states],
        "Population",
        "Income",
        "Age",
    ]
    assert (by_name.drop(names) == 0).all()
    return np.r_[intercept, by_name[names]]


def split_auc(scored: pd.DataFrame, split: str) -> float:
    split_rows = scored[scored.split == split]
    return pairwise_auc(split_rows.highercrime, split_rows.margin)


def assert_probabilities(actual: pd.DataFrame, expected) -> None:
    np.testing.assert_allclose(actual.probability, expected, rtol=1e-3, atol=1e-9)
    np.testing.assert_array_equal(
        actual.prediction.dropna(), actual.probability.dropna() > 0.5
    )


def test_split_matches_ratios_and_is_independent_of_partitioning(spark, medium_dir):
    def is_near_fraction(mask: pd.Series, fraction: float) -> bool:
        return abs(mask.sum() - fraction * len(mask)) <= 2.5 * len(mask) ** 0.5

    splits = QUERIES["train_test_split"](spark, medium_dir).toArrow().to_pandas()
    is_train = splits.split == "train"
    assert is_near_fraction(is_train, 0.7)
    assert all(is_near_fraction(mask, 0.7) for _, mask in is_train.groupby(splits.year))
    assert all(
        is_near_fraction(splits.fold[is_train] == fold, 1 / 3) for fold in range(3)
    )
    assert splits.fold[~is_train].isna().all()
    panel = read_table(spark, medium_dir, "state_years").select("row_id", "state")
    assert_tables_equal(
        SplitConfig().assign(panel), SplitConfig().assign(panel.repartition(7, "state"))
    )


def test_default_model_converges_and_scores_match_coefficients(result, rows, train):
    fitted = result("fit_logistic")
    scored = result("score_default_model")
    assert fitted.name.tolist() == ["intercept", *result("feature_names").name]
    objective = DenseLogisticObjective(train, NO_PENALTY)
    coefficients = to_coefficient_vector(objective, fitted.coefficient[0], fitted[1:])
    assert objective.optimality_gap(coefficients) < 1e-4
    pd.testing.assert_frame_equal(scored.iloc[:, :5], rows[scored.columns[:5]])
    np.testing.assert_allclose(
        scored.margin, objective.design(rows) @ coefficients, atol=1e-6
    )
    assert_probabilities(scored, sigmoid(scored.margin))


def test_cross_validation_reports_fold_sizes_and_auc(spark, result, rows, train):
    folds = result("cross_validate")
    assert folds.held_rows.tolist() == train.groupby("fold").size().tolist()
    assert (folds.fit_rows + folds.held_rows == len(train)).all()
    assert (folds.model_rows == len(rows)).all()
    for fold, holdout in train.groupby("fold"):
        fold_train = train[train.fold != fold]
        objective = DenseLogisticObjective(fold_train, NO_PENALTY)
        coefficients = objective.coefficients_of(
            fit_logistic(spark.createDataFrame(fold_train))
        )
        expected_auc = pairwise_auc(
            holdout.highercrime, objective.design(holdout) @ coefficients
        )
        assert folds.auc[fold] == pytest.approx(expected_auc, abs=1e-3)
    np.testing.assert_allclose(folds.mean_auc, folds.auc.mean())
    np.testing.assert_allclose(
        folds.test_auc, split_auc(result("score_default_model"), "test")
    )


def test_ridge_candidate_auc_matches_dense_fits(result, train):
    grid = result("grid_search")
    assert grid.index[grid.is_best].tolist() == [grid.mean_auc.idxmax()]
    for candidate in grid[(grid.reg_param > 0) & (grid.elastic_net == 0)].itertuples():
        aucs = []
        for fold, holdout in train.groupby("fold"):
            objective = DenseLogisticObjective(
                train[train.fold != fold], Penalty(candidate.reg_param)
            )
            aucs.append(
                pairwise_auc(
                    holdout.highercrime, objective.ridge_probabilities(holdout)
                )
            )
        assert candidate.mean_auc == pytest.approx(np.mean(aucs), abs=1e-3)


def test_best_model_is_refitted_with_consistent_scores_and_roc(result, rows, train):
    best = result("grid_search").query("is_best").iloc[0]
    fitted, scored, roc = map(
        result, ("named_coefficients", "score_best_model", "best_model_roc")
    )
    for table in (fitted, scored):
        assert (table.reg_param == best.reg_param).all()
        assert (table.elastic_net == best.elastic_net).all()
    objective = DenseLogisticObjective(train, Penalty(best.reg_param, best.elastic_net))
    coefficients = to_coefficient_vector(objective, fitted.intercept[0], fitted)
    assert objective.optimality_gap(coefficients) < 1e-4
    assert_probabilities(scored, sigmoid(objective.design(rows) @ coefficients))
    aucs = {split: split_auc(scored, split) for split in ("train", "test")}
    np.testing.assert_allclose(scored.split_auc, scored.split.map(aucs))
    np.testing.assert_allclose(roc.train_auc, aucs["train"])
    np.testing.assert_allclose(np.trapezoid(roc.tpr, roc.fpr), aucs["train"])


def test_both_models_are_evaluated_on_both_splits(result):
    queries = {"tuned": "score_best_model", "untuned": "score_default_model"}
    assert len(result("evaluate_best_model")) == 4
    for row in result("evaluate_best_model").itertuples():
        scored = result(queries[row.model])
        split_rows = scored[scored.split == row.split]
        assert row.tp == (split_rows.highercrime * split_rows.prediction).sum()
        assert row.accuracy == pytest.approx(
            (split_rows.highercrime == split_rows.prediction).mean()
        )
        assert row.auc == pytest.approx(split_auc(scored, row.split))


def test_threshold_sweep_matches_metrics_at_default_threshold(result):
    sweep = result("threshold_sweep")
    keys = ["model", "split"]
    assert len(sweep) == 4 * 101
    pd.testing.assert_frame_equal(
        sweep[sweep.threshold == 0.5]
        .drop(columns="threshold")
        .set_index(keys)
        .sort_index(),
        result("evaluate_best_model").drop(columns="auc").set_index(keys).sort_index(),
    )


def test_training_summary_matches_source_queries(result, rows, train):
    grid = result("grid_search")
    best_scores = result("score_best_model")
    best = grid.query("is_best").iloc[0]
    (summary,) = result("train_and_evaluate").to_dict("records")
    assert summary == pytest.approx(
        {
            "model_rows": len(rows),
            "train_rows": len(train),
            "test_rows": len(rows) - len(train),
            "feature_count": rows.state.nunique() + 3,
            "candidates": 12,
            "default_test_auc": split_auc(result("score_default_model"), "test"),
            "default_cv_auc": grid.mean_auc[0],
            "best_reg_param": best.reg_param,
            "best_elastic_net": best.elastic_net,
            "best_cv_auc": best.mean_auc,
            "best_train_auc": split_auc(best_scores, "train"),
            "best_test_auc": split_auc(best_scores, "test"),
        }
    )


def test_published_reports_match_source_queries(result):
    def to_points(
        pdf: pd.DataFrame, item_col: str | None, x_col: str, y_col: str
    ) -> pd.DataFrame:
        items = pdf[item_col].fillna("none") if item_col else "none"
        points = pd.DataFrame(
            {"item": items, "x": pdf[x_col].astype(float), "y": pdf[y_col]}
        )
        return points.sort_values(["item", "x", "y"], ignore_index=True)

    expected = {
        "trend": to_points(result("baseline_trend"), None, "year", "average_crime"),
        "change": to_points(
            result("baseline_change"), None, "year", "crime_pct_change"
        ),
        "roc": to_points(result("best_model_roc"), None, "fpr", "tpr"),
        "coefficients": to_points(
            result("named_coefficients"), "name", "idx", "coefficient"
        ),
    }
    for prefix, query in (
        ("above", "above_baseline_snapshot"),
        ("gap", "gap_snapshot"),
    ):
        for year, pdf in result(query).groupby("year"):
            value_col = pdf.columns[-1]
            expected[f"{prefix}_{year}"] = to_points(
                pdf, "state_abbreviation", "year", value_col
            )
    reports = dict(list(result("publish_reports").groupby("report")))
    metrics = reports.pop("metrics").set_index("item").y
    assert reports.keys() == expected.keys()
    for name, report in reports.items():
        pd.testing.assert_frame_equal(
            to_points(report, "item", "x", "y"), expected[name]
        )

    test_rows = result("score_default_model").query("split == 'test'")
    confusion = pd.crosstab(test_rows.highercrime, test_rows.prediction).to_numpy()
    assert metrics[["tn", "fp", "fn", "tp"]].tolist() == confusion.ravel().tolist()
    assert (
        len(metrics) == 8 and metrics["accuracy"] == confusion.trace() / confusion.sum()
    )


def test_forecast_trains_only_on_earlier_years(result, rows):
    train_rows = rows[rows.year <= 2016]
    test_rows = rows[rows.year > 2016]
    actual = result("forecast_later_years")
    assert actual.row_id.tolist() == test_rows.row_id.tolist()
    assert_probabilities(
        actual,
        DenseLogisticObjective(train_rows, FULL_RIDGE).ridge_probabilities(test_rows),
    )


def test_holdout_split_is_grouped_by_state(result, rows):
    actual = result("unseen_state_holdout")
    assert (
        actual.groupby("state").split.nunique() == 1
    ).all() and actual.split.nunique() == 2
    objective = DenseLogisticObjective(rows[actual.split == "train"], FULL_RIDGE)
    assert_probabilities(actual, objective.ridge_probabilities(rows))


def test_score_updates_returns_expected_status_and_probability(result, updates):
    actual = result("score_updates")
    assert updates.status.nunique() == 3
    pd.testing.assert_frame_equal(actual.iloc[:, :4], updates[actual.columns[:4]])
    assert_probabilities(actual, updates.probability)


def test_updates_are_scored_with_saved_best_model_coefficients(result, updates):
    actual = result("tune_and_score_updates")
    fitted = result("named_coefficients")
    assert actual.status.tolist() == updates.status.tolist()
    assert all(
        set(actual[name]) == set(fitted[name]) for name in ("reg_param", "elastic_net")
    )
    weights = dict(zip(fitted.name, fitted.coefficient, strict=True))
    margin = fitted.intercept[0] + ("stateVector_" + updates.state).map(weights)
    margin += sum(
        updates[name] * weights[name.capitalize()] for name in NUMERIC_FEATURES
    )
    np.testing.assert_allclose(
        actual.margin, margin.where(updates.status == "scored"), atol=1e-6
    )
    np.testing.assert_allclose(
        actual.probability, 1 / (1 + np.exp(-actual.margin)), atol=1e-12
    )
    np.testing.assert_array_equal(actual.income, updates.income)


def test_published_predictions_include_input_columns(result, rows):
    actual = result("publish_predictions")
    input_cols = list(actual.columns[:10])
    labelled = rows.rename(columns={"rate": "crime_per_hundred_thousand"})
    pd.testing.assert_frame_equal(actual[input_cols], labelled[input_cols])
    for model in ("default", "best"):
        for score_col in ("margin", "probability", "prediction"):
            expected = result(f"score_{model}_model")[score_col]
            np.testing.assert_allclose(
                actual[f"{model}_{score_col}"], expected, atol=1e-6
            )


def test_streaming_scores_are_aggregated_by_day(result, updates):
    actual = result("stream_score_updates")
    days = updates.received_at.dt.date
    counts = pd.crosstab(days, updates.status)[["scored", "incomplete", "unseen_state"]]
    assert actual.iloc[:, :4].values.tolist() == counts.reset_index().values.tolist()
    means = updates.probability.groupby(days).mean()
    np.testing.assert_allclose(actual.mean_probability, means, rtol=1e-3)


def test_pipeline_scores_only_panel_rows_with_non_null_state(result):
    panel, actual = (
        result(name).sort_values(["place_id", "year"], ignore_index=True)
        for name in ("build_panel", "observations_to_predictions")
    )
    pd.testing.assert_frame_equal(actual.iloc[:, :3], panel.iloc[:, :3])
    rate = np.floor(panel.crime / panel.population.replace(0, np.nan) * 100_000)
    average = np.floor(rate.groupby(panel.year).transform("mean") + 0.5)
    np.testing.assert_array_equal(
        actual.iloc[:, 3:6], np.c_[rate, average, rate > average]
    )
    assert panel.state.isna().any() and (panel.state == "").any()
    for name in ("split", "probability", "prediction"):
        assert (actual[name].isna() == panel.state.isna()).all()


def test_pipeline_achieves_high_test_auc_on_sample_data(spark, medium_dir):
    scored = (
        QUERIES["observations_to_predictions"](spark, medium_dir).toArrow().to_pandas()
    )
    test_rows = scored[scored.split == "test"]
    assert pairwise_auc(test_rows.highercrime, test_rows.probability) > 0.9


@pytest.mark.parametrize(
    ("name", "row_count"),
    [
        ("train_and_evaluate", 1),
        ("publish_reports", 3 + 8),
        ("score_best_model", 0),
        ("score_updates", 0),
        ("observations_to_predictions", 0),
    ],
)
def test_queries_handle_empty_tables(spark, empty_dir, name, row_count):
    assert QUERIES[name](spark, empty_dir).count() == row_count
