"""Distributed training converges to the optimum of its objective and matches MLlib."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array

from panelwright.model.features import FeatureEncoding
from panelwright.model.logistic import (
    FULL_RIDGE,
    NO_PENALTY,
    LogisticModel,
    Penalty,
    score_models_long,
)
from panelwright.model.training import TrainingSet, fit_logistic
from panelwright.model.tuning import (
    DEFAULT_GRID,
    Candidate,
    best_candidate,
    cross_validate,
)
from tests import mllib
from tests.brute_force import DenseLogisticObjective, pairwise_auc, sigmoid
from tests.comparison import assert_tables_equal
from tests.support import get_physical_plan

SCHEMA = (
    "row_id bigint, state string, population bigint, income double, age double, "
    "highercrime double, fold int"
)
PENALTIES = [
    NO_PENALTY,
    FULL_RIDGE,
    Penalty(0.001, 0.0),
    Penalty(0.2, 1.0),
    Penalty(0.02, 1.0),
    Penalty(0.001, 1.0),
    Penalty(0.05, 0.5),
]


def generate_training_rows(num_rows: int = 900, seed: int = 1) -> pd.DataFrame:
    """Generate skewed data: one state has a third of the rows, one a single row, some one class."""
    rng = np.random.default_rng(seed)
    state_ids = np.where(rng.random(num_rows) < 1 / 3, 0, rng.integers(1, 40, num_rows))
    state_ids[0] = 40
    state_effects = rng.normal(0, 2.5, 41)
    populations = rng.lognormal(14, 1, 41)
    income = rng.normal(3e4, 4e3, num_rows)
    positive_probability = sigmoid(state_effects[state_ids] - (income - 3e4) / 2e3)
    return pd.DataFrame(
        {
            "row_id": np.arange(num_rows),
            "state": [f"S{state_id}" for state_id in state_ids],
            "population": (
                populations[state_ids] * rng.uniform(0.95, 1.05, num_rows)
            ).astype(np.int64),
            "income": income,
            "age": rng.uniform(30, 45, num_rows).round(1),
            "highercrime": (rng.random(num_rows) < positive_probability).astype(float),
            "fold": rng.integers(0, 3, num_rows).astype(np.int32),
        }
    )


ROWS = generate_training_rows()
DEGENERATE_DATASETS = {
    "one state": ROWS.assign(state="S"),
    "one class": ROWS.assign(highercrime=0.0),
    "constant feature": ROWS.assign(age=33.3),
    "equal features": ROWS.assign(age=ROWS.income / 1000),
    "separable by a feature": ROWS.assign(highercrime=(ROWS.income > 3e4) * 1.0),
    "separable by state": ROWS.assign(highercrime=(ROWS.state < "S2") * 1.0),
    "a third are copies": pd.concat([ROWS[:600], *[ROWS[5:6]] * 300]),
    "two rows": ROWS[:2].assign(highercrime=[0.0, 1.0]),
}


@pytest.fixture(params=["whole states", "split states"])
def either_route(request):
    if request.param == "split states":
        request.getfixturevalue("as_if_large")


def assert_all_optimal(spark, pdf, caplog):
    models = TrainingSet(spark.createDataFrame(pdf, SCHEMA)).models(PENALTIES)
    assert "not converged" not in caplog.text
    for penalty, model in models.items():
        reference = DenseLogisticObjective(pdf, penalty)
        coefficients = reference.coefficients_of(model)
        assert np.isfinite(coefficients).all()
        assert (coefficients[1:][reference.spread[1:] == 0] == 0).all(), penalty
        assert reference.optimality_gap(coefficients) < 1e-4, penalty


def test_fit_reaches_optimum_for_every_penalty(spark, either_route, caplog):
    assert_all_optimal(spark, ROWS, caplog)


@pytest.mark.parametrize("case", DEGENERATE_DATASETS)
def test_fit_reaches_optimum_on_degenerate_data(spark, as_if_large, case, caplog):
    assert_all_optimal(spark, DEGENERATE_DATASETS[case], caplog)


@pytest.mark.parametrize("outlier", [1e12, 1e150, 1.7e308])
def test_coefficients_stay_finite_with_extreme_outliers(spark, outlier, caplog):
    pdf = ROWS.assign(income=ROWS.income.mask(ROWS.row_id.isin([3, 4]), outlier))
    for model in (
        TrainingSet(spark.createDataFrame(pdf, SCHEMA)).models(PENALTIES[:2]).values()
    ):
        effects = [row.effect for row in model.effects.collect()]
        assert np.isfinite([model.intercept, *model.slopes.values(), *effects]).all()
    assert "not converged" not in caplog.text


@pytest.mark.parametrize(
    ("limit", "message"),
    [
        ("training.MAX_PASSES", "not converged in 1 passes"),
        ("training.MAX_SPLIT_STATES", "raise spark.panelwright.hotKeyRows"),
        ("blocks._MAX_EFFECT_STEPS", "not converged in 1 steps"),
    ],
)
def test_fit_raises_when_limit_is_exceeded(
    spark, as_if_large, monkeypatch, limit, message
):
    monkeypatch.setattr(f"panelwright.model.{limit}", 1)
    with pytest.raises(Exception, match=message):
        fit_logistic(spark.createDataFrame(ROWS, SCHEMA))


def test_empty_training_set_predicts_probability_one_half(spark):
    model = fit_logistic(spark.createDataFrame([], SCHEMA), FULL_RIDGE)
    scored = model.score(spark.createDataFrame(ROWS[:1], SCHEMA)).first()
    assert (scored.status, scored.probability, scored.prediction) == (
        "unseen_state",
        0.5,
        0.0,
    )


def test_features_and_coefficients_match_mllib(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    features_df = mllib.fit_feature_pipeline(df).transform(df)
    encoding = FeatureEncoding.fit(df)
    dense_features = np.zeros((len(ROWS), encoding.width))
    for entry in encoding.transform(df).collect():
        dense_features[entry.row_id, entry.idx] = entry.value
    mllib_features = (
        features_df.orderBy("row_id").select(vector_to_array("features")).collect()
    )
    assert (dense_features == np.array([vector for (vector,) in mllib_features])).all()

    penalty = Penalty(0.05, 0.5)
    mllib_model = mllib.build_estimator(penalty).setTol(1e-10).fit(features_df)
    actual_params = (
        fit_logistic(df, penalty).parameters(encoding).orderBy("idx").collect()
    )
    assert [row.coefficient for row in actual_params] == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients.toArray()], rel=1e-3, abs=1e-9
    )


def test_unpenalised_loss_is_no_worse_than_mllib(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    mllib_model = mllib.build_estimator().fit(
        mllib.fit_feature_pipeline(df).transform(df)
    )
    reference = DenseLogisticObjective(ROWS, NO_PENALTY)
    actual_loss = reference.objective(reference.coefficients_of(fit_logistic(df)))
    assert actual_loss <= mllib_model.summary.objectiveHistory[-1] + 1e-6


def test_grid_search_matches_mllib(spark):
    grid = [Penalty(0.2, 0.0), Penalty(1.0, 1.0)]
    df = spark.createDataFrame(ROWS, SCHEMA)
    mllib_cv = mllib.build_cross_validator(grid).fit(
        mllib.fit_feature_pipeline(df).transform(df)
    )
    mean_aucs = [
        candidate.mean_auc
        for candidate in cross_validate(TrainingSet(df, folds=3), grid)
    ]
    assert mean_aucs == pytest.approx(mllib_cv.avgMetrics, abs=2e-4)


def test_mllib_pipeline_rejects_too_many_states(spark):
    with pytest.raises(ValueError, match="41 states"):
        mllib.fit_feature_pipeline(spark.createDataFrame(ROWS, SCHEMA), max_states=40)


def test_cross_validation_uses_out_of_fold_predictions(spark, either_route):
    pdf = ROWS.assign(highercrime=ROWS.highercrime.where(ROWS.fold < 2, 0.0))
    training_set = TrainingSet(spark.createDataFrame(pdf, SCHEMA), folds=3)
    (candidate,) = cross_validate(training_set, [FULL_RIDGE])
    expected = []
    for fold in range(3):
        holdout = pdf[pdf.fold == fold]
        reference = DenseLogisticObjective(pdf[pdf.fold != fold], FULL_RIDGE)
        expected.append(
            pairwise_auc(holdout.highercrime, reference.ridge_probabilities(holdout))
        )
    assert expected[2] is None
    assert candidate.fold_aucs == pytest.approx(expected, abs=1e-12)
    assert candidate.mean_auc == pytest.approx(np.mean(expected[:2]), abs=1e-12)
    (binned,) = cross_validate(training_set, [FULL_RIDGE], bin_width=0.001)
    assert binned.fold_aucs == pytest.approx(expected, abs=2e-4)


def test_model_save_load_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    model = fit_logistic(df, FULL_RIDGE)
    encoding = FeatureEncoding.fit(df)
    model.save(str(tmp_path), encoding.states)
    loaded = LogisticModel.load(spark, str(tmp_path))
    assert loaded.penalty == FULL_RIDGE
    assert_tables_equal(loaded.score(df), model.score(df))
    assert_tables_equal(
        loaded.parameters(FeatureEncoding.of(loaded.effects)),
        model.parameters(encoding),
    )


def test_multi_model_scoring_uses_one_join_and_matches_individual_scores(
    spark, either_route
):
    df = spark.createDataFrame(ROWS, SCHEMA)
    models = {
        "a": fit_logistic(df),
        "b": fit_logistic(df.where("state < 'S2'"), FULL_RIDGE),
    }
    missing_values_df = df.replace("S3", None).replace(33.3, float("nan"), "age")
    scores_df = score_models_long(missing_values_df, models)
    assert get_physical_plan(scores_df).count("Join") == 1
    for name, model in models.items():
        expected_df = model.score(missing_values_df).drop("status")
        assert_tables_equal(
            scores_df.where(scores_df.model == name).drop("model"), expected_df
        )


def test_default_grid_search_converges_in_few_passes_and_releases_cache(spark, caplog):
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_persistent_rdds())
    with caplog.at_level("DEBUG", logger="panelwright.model.training"):
        cross_validate(
            TrainingSet(spark.createDataFrame(ROWS, SCHEMA), folds=3), DEFAULT_GRID
        )
    assert 0 < caplog.text.count("still moving") < 10
    assert set(get_persistent_rdds()) <= initial_rdd_ids


def test_default_grid_varies_elastic_net_param_fastest():
    assert len(DEFAULT_GRID) == 12
    assert DEFAULT_GRID[:3] == (Penalty(0, 0), Penalty(0, 1), Penalty(0.2, 0))


def test_best_candidate_picks_first_on_ties_and_ranks_null_aucs_last():
    aucs = [(None, None), (0.25, 0.75), (0.5, None), (0.0, 0.0)]
    candidates = [
        Candidate(index, NO_PENALTY, fold_aucs) for index, fold_aucs in enumerate(aucs)
    ]
    assert best_candidate(candidates).grid_index == 1
    assert best_candidate([candidates[0], candidates[3]]).grid_index == 3


@pytest.mark.parametrize("setting", [(-1, 0), (1, 2), (float("nan"), 0)])
def test_invalid_penalties_are_rejected(setting):
    with pytest.raises(ValueError):
        Penalty(*setting)
