"""Prepare a panel for modelling, then train, tune and evaluate models on it."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.model.features import NUMERIC_FEATURES, FeatureEncoding, is_model_row
from panelwright.model.logistic import (
    NO_PENALTY,
    LogisticModel,
    Penalty,
    score_models_long,
)
from panelwright.model.splits import (
    TEST,
    TRAIN,
    SplitConfig,
    select_test_rows,
    train_rows,
)
from panelwright.model.training import FitSpec, TrainingSet, fit_logistic
from panelwright.model.tuning import (
    DEFAULT_GRID,
    Candidate,
    best_candidate,
    cross_validate,
)
from panelwright.operators.evaluation import (
    area_under_roc,
    classification_metrics,
    downsampled_roc_curve,
    threshold_metrics,
)
from panelwright.operators.skew import inline_if_small
from panelwright.panel.labels import (
    LABEL,
    label_against_baseline,
    with_crime_rate,
    yearly_averages,
)
from panelwright.sources.literals import literal_table
from panelwright.sources.workspace import materialise

log = logging.getLogger(__name__)

_MODEL_AND_SPLIT = ["model", "split"]
_INPUT_COLUMNS = (
    "row_id",
    "year",
    "state",
    "state_abbreviation",
    "crime",
    *NUMERIC_FEATURES,
)


@dataclass(frozen=True)
class RowCounts:
    """Row counts by split and fold. `set_aside` counts rows missing a year or a feature."""

    set_aside: int
    test: int
    folds: tuple[int, ...]

    @property
    def train(self) -> int:
        """The number of training rows across all folds."""
        return sum(self.folds)

    @property
    def model(self) -> int:
        """The total number of training and test rows."""
        return self.train + self.test


@dataclass(frozen=True)
class Search:
    """Grid search results, with the best and untuned models refitted on the full training set."""

    candidates: Sequence[Candidate]
    best: Candidate
    best_model: LogisticModel
    untuned: Candidate
    untuned_model: LogisticModel


def aucs_by_split(
    scored_df: DataFrame, model_names: Iterable[str]
) -> list[dict[str, float | None]]:
    """Return the exact training and test AUC of each named `model` in a scored DataFrame."""
    auc_df = area_under_roc(
        scored_df, label=LABEL, score="margin", keys=_MODEL_AND_SPLIT
    )
    aucs = {(row.model, row.split): row.auc for row in auc_df.collect()}
    return [
        {split: aucs.get((name, split)) for split in (TRAIN, TEST)}
        for name in model_names
    ]


class Experiment:
    """Labels a panel and splits it into training and test sets. Test rows are only scored.

    Labels and state indexes are computed from all rows, and by default the same state appears in
    both sets. A high test AUC therefore largely reflects memorised state identity.

    The panel is read once: the required columns are materialised and reused by all later passes.
    """

    def __init__(self, panel: DataFrame, split: SplitConfig | None = None) -> None:
        self.spark = panel.sparkSession
        self.panel = panel
        self.split = split or SplitConfig()
        columns = [
            name
            for name in panel.columns
            if name.lower() in (*_INPUT_COLUMNS, *self.split.keys)
        ]
        self._stored = materialise(panel.select(*columns), "model-rows")
        self.averages = inline_if_small(yearly_averages(self._stored))
        self.labelled = label_against_baseline(
            with_crime_rate(self._stored), self.averages
        )
        self.rows = self.split.assign(self.labelled.filter(is_model_row()))
        self.train = train_rows(self.rows)
        self.test = select_test_rows(self.rows)

    @property
    def set_aside(self) -> DataFrame:
        """The panel rows excluded from modelling because they lack a year or a feature."""
        return self.panel.filter(~is_model_row())

    def fit_encoding(self) -> FeatureEncoding:
        """Fit the feature encoding on both training and test rows."""
        return FeatureEncoding.fit(self._stored.filter(is_model_row()))

    def count_rows(self) -> RowCounts:
        """Count the excluded, test and per-fold rows, and log the totals."""
        split_col = F.when(is_model_row(), F.col("split"))
        grouped = self.split.assign(self._stored).groupBy(
            split_col, F.when(split_col == TRAIN, F.col("fold"))
        )
        sizes = Counter(
            {(split, fold): count for split, fold, count in grouped.count().collect()}
        )
        fold_sizes = tuple(sizes[TRAIN, fold] for fold in range(self.split.folds))
        counts = RowCounts(sizes[None, None], sizes[TEST, None], fold_sizes)
        log.info(
            "%d model rows; %d incomplete rows set aside",
            counts.model,
            counts.set_aside,
        )
        return counts

    def fit(self, penalty: Penalty = NO_PENALTY) -> LogisticModel:
        """Fit one model on the training set."""
        return fit_logistic(self.train, penalty)

    def rank(
        self, grid: Sequence[Penalty] = DEFAULT_GRID, *, bin_width: float | None = None
    ) -> list[Candidate]:
        """Cross-validate each penalty on the training set."""
        return cross_validate(
            TrainingSet(self.train, self.split.folds), grid, bin_width=bin_width
        )

    def search(
        self, grid: Sequence[Penalty] = DEFAULT_GRID, *, bin_width: float | None = None
    ) -> Search:
        """Cross-validate each penalty, and refit the best and untuned models."""
        penalties = [*grid, NO_PENALTY]
        held_out_folds = [*range(self.split.folds), None]
        training = TrainingSet(self.train, self.split.folds)
        # Refit every candidate alongside its folds to avoid extra data passes for the best model.
        training.solve(
            [
                FitSpec.of(penalty, fold)
                for penalty in penalties
                for fold in held_out_folds
            ]
        )
        *candidates, untuned = cross_validate(training, penalties, bin_width=bin_width)
        best = best_candidate(candidates)
        models = training.models([best.penalty, NO_PENALTY])
        return Search(
            candidates, best, models[best.penalty], untuned, models[NO_PENALTY]
        )

    def split_aucs(self, *models: LogisticModel) -> list[dict[str, float | None]]:
        """Return the exact training and test AUC of each model."""
        models_by_name = {f"model{i}": model for i, model in enumerate(models)}
        return aucs_by_split(
            score_models_long(self.rows, models_by_name), models_by_name
        )

    def evaluate(self, models: Mapping[str, LogisticModel]) -> DataFrame:
        """Compute the confusion matrix, derived metrics and AUC per model and split."""
        scored_df = score_models_long(self.rows, models)
        metrics_df = classification_metrics(
            scored_df, label=LABEL, keys=_MODEL_AND_SPLIT
        )
        auc_df = area_under_roc(
            scored_df, label=LABEL, score="margin", keys=_MODEL_AND_SPLIT
        )
        return metrics_df.join(auc_df.drop("positives", "negatives"), _MODEL_AND_SPLIT)

    def sweep_thresholds(self, models: Mapping[str, LogisticModel]) -> DataFrame:
        """Compute the confusion matrix and derived metrics per model, split and threshold."""
        scored_df = score_models_long(self.rows, models)
        return threshold_metrics(scored_df, label=LABEL, keys=_MODEL_AND_SPLIT)

    def training_roc(self, model: LogisticModel) -> DataFrame:
        """Return the model's training ROC curve, downsampled for plotting, with `train_auc`."""
        roc_df = downsampled_roc_curve(
            model.score(self.train), label=LABEL, score="margin"
        )
        return roc_df.withColumnRenamed("auc", "train_auc")

    def fold_table(
        self, candidate: Candidate, counts: RowCounts, test_auc: float | None
    ) -> DataFrame:
        """Return one row per fold, with the candidate's mean AUC and its test AUC after refitting."""
        folds = zip(counts.folds, candidate.fold_aucs, strict=True)
        return literal_table(
            self.spark,
            [
                (
                    fold,
                    counts.model,
                    counts.train - size,
                    size,
                    auc,
                    candidate.mean_auc,
                    test_auc,
                )
                for fold, (size, auc) in enumerate(folds)
            ],
            "fold int, model_rows bigint, fit_rows bigint, held_rows bigint, auc double, "
            "mean_auc double, test_auc double",
        )

    def feature_aucs(self) -> DataFrame:
        """Compute the univariate AUC of each numeric feature, using its value as the score."""
        features_df = self.rows.select(
            LABEL, *[F.col(name).cast("double") for name in NUMERIC_FEATURES]
        )
        return area_under_roc(
            features_df.unpivot(LABEL, list(NUMERIC_FEATURES), "feature", "value"),
            label=LABEL,
            score="value",
            keys=["feature"],
            groups=literal_table(self.spark, zip(NUMERIC_FEATURES), "feature string"),
        )
