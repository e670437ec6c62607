"""Regularisation tuning by cross-validated AUC."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from panelwright.functions.numbers import log_bin
from panelwright.model.logistic import Penalty
from panelwright.model.training import FitSpec, TrainingSet
from panelwright.operators.evaluation import area_under_roc
from panelwright.operators.skew import hot_key_threshold
from panelwright.sources.literals import literal_table


def penalty_grid(
    reg_params: Iterable[float], elastic_nets: Iterable[float]
) -> tuple[Penalty, ...]:
    """Return every parameter combination, with `elastic_net` varying fastest."""
    return tuple(Penalty(*params) for params in product(reg_params, elastic_nets))


DEFAULT_GRID = penalty_grid((0.0, 0.2, 0.4, 0.6, 0.8, 1.0), (0.0, 1.0))


@dataclass(frozen=True)
class Candidate:
    """A penalty and its AUC on each fold. The AUC is None if a fold lacks either class."""

    grid_index: int
    penalty: Penalty
    fold_aucs: tuple[float | None, ...]

    @property
    def mean_auc(self) -> float | None:
        """The mean AUC over the folds where it is defined."""
        valid_aucs = [auc for auc in self.fold_aucs if auc is not None]
        return fmean(valid_aucs) if valid_aucs else None


def cross_validate(
    training_set: TrainingSet,
    grid: Sequence[Penalty],
    *,
    bin_width: float | None = None,
) -> list[Candidate]:
    """Run k-fold cross-validation for every penalty. The AUCs are exact by default.

    With a `bin_width` such as 0.001, scores in the same bin of that relative width count as ties.
    This changes an AUC around the fifth decimal place, and shuffles a histogram, not raw scores.
    """
    folds = range(training_set.folds)
    fits = list(
        dict.fromkeys(FitSpec.of(penalty, fold) for penalty in grid for fold in folds)
    )
    scores = training_set.held_out_scores(fits)
    if bin_width:
        scores = scores.withColumn("score", log_bin("score", width=bin_width))
    bounded = bool(bin_width) or training_set.row_count <= hot_key_threshold(
        scores.sparkSession
    )
    auc_df = area_under_roc(
        scores, label="label", score="score", keys=["trial"], bounded=bounded
    )
    auc_by_fit = {fits[row.trial]: row.auc for row in auc_df.collect()}
    return [
        Candidate(
            i,
            penalty,
            tuple(auc_by_fit.get(FitSpec.of(penalty, fold)) for fold in folds),
        )
        for i, penalty in enumerate(grid)
    ]


def best_candidate(candidates: Sequence[Candidate]) -> Candidate:
    """Return the candidate with the highest mean AUC, breaking ties by lowest grid index."""
    return max(
        candidates,
        key=lambda c: (-1 if c.mean_auc is None else c.mean_auc, -c.grid_index),
    )


def build_candidate_table(
    spark: SparkSession, candidates: Sequence[Candidate]
) -> DataFrame:
    """Return one row per candidate, flagging the best one in `is_best`."""
    best = best_candidate(candidates)
    return literal_table(
        spark,
        [
            (
                c.grid_index,
                c.penalty.reg_param,
                c.penalty.elastic_net,
                c.mean_auc,
                c is best,
            )
            for c in candidates
        ],
        "grid_index int, reg_param double, elastic_net double, mean_auc double, is_best boolean",
    )
