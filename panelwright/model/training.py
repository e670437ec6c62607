"""Batch training of logistic regression models with state fixed effects.

MLlib keeps a dense vector with one entry per state in every task and makes up to a hundred passes
per fit, so a cross-validated search makes hundreds. Here the rows are shuffled by state once. Tasks
solve their states' effects locally, Spark sums the remaining derivative terms, and Newton's method
optimises the shared coefficients of all candidates and folds together, typically in five passes
that shuffle no training rows. The objective function is the same as MLlib's.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from panelwright.functions.numbers import finite
from panelwright.model import blocks
from panelwright.model.blocks import MIN_RIDGE, NO_FOLD, NOT_SPLIT, Block, Trial
from panelwright.model.features import NUMERIC_FEATURES
from panelwright.model.logistic import NO_PENALTY, LogisticModel, Penalty
from panelwright.model.newton import LOSS_TOLERANCE, Derivatives, NewtonSolver
from panelwright.operators.skew import (
    HOT_KEY_SETTING,
    hot_key_threshold,
    salt,
    task_count,
)
from panelwright.panel.labels import LABEL
from panelwright.sources.literals import literal_table
from panelwright.sources.workspace import checkpoint, materialise

log = logging.getLogger(__name__)

MIN_BLOCK_ROWS = 5_000
MAX_BLOCK_ROWS = 50_000
MAX_SPLIT_STATES = 10_000
MAX_PASSES = 100

_WIDTH = 1 + len(NUMERIC_FEATURES)
_TERMS = 1 + _WIDTH + _WIDTH**2


@dataclass(frozen=True)
class FitSpec:
    """The regularisation strengths and optional held-out fold for a single fit."""

    ridge: float
    lasso: float
    held_out_fold: int | None = None

    @classmethod
    def of(cls, penalty: Penalty, held_out_fold: int | None = None) -> FitSpec:
        """Create a spec from a penalty. Equivalent penalties produce equal specs."""
        return cls(penalty.ridge, penalty.lasso, held_out_fold)


def fit_logistic(rows: DataFrame, penalty: Penalty = NO_PENALTY) -> LogisticModel:
    """Fit a single model on labelled rows with no missing features."""
    return TrainingSet(rows).models([penalty])[penalty]


class TrainingSet:
    """Labelled rows, partitioned by state into blocks and checkpointed to survive executor loss.

    If `folds` is set, `rows` must have a `fold` column with values from 0 to `folds - 1`.
    """

    def __init__(self, rows: DataFrame, folds: int = 0) -> None:
        self.folds = folds
        self._spark = rows.sparkSession
        rows = rows if folds else rows.withColumn("fold", F.lit(NO_FOLD))
        filters = {None: F.lit(True)} | {
            fold: F.col("fold") != fold for fold in range(folds)
        }
        moments = rows.agg(*map(_moments, filters.values())).first()
        self._moments = dict(zip(filters, moments, strict=True))
        self.row_count = self._moments[None].rows
        self._split_states = _find_skewed_states(rows, self.row_count, filters.values())
        self._split_counts = {
            fold: np.array(
                [state.counts[index] for state in self._split_states]
            ).reshape(-1, 2)
            for index, fold in enumerate(filters)
        }
        self._blocks = checkpoint(
            _partition_into_blocks(rows, self.row_count, self._split_states)
        )
        self._solved: dict[FitSpec, Trial] = {}

    def solve(self, fits: Sequence[FitSpec]) -> list[Trial]:
        """Return the optimum of each fit, batching uncached fits into shared passes."""
        solvers = {
            fit: self._new_search(fit) for fit in fits if fit not in self._solved
        }
        for iteration in range(1, MAX_PASSES + 1):
            active = {fit: solver for fit, solver in solvers.items() if not solver.done}
            if not active:
                break
            log.debug(
                "pass %d: %d of %d fits still moving",
                iteration,
                len(active),
                len(solvers),
            )
            terms = self._sum_terms(
                [self._trial(fit, s.trial) for fit, s in active.items()]
            )
            for solver, sums in zip(active.values(), terms, strict=True):
                solver.advance(Derivatives.from_terms(sums, _WIDTH))
        for fit, solver in solvers.items():
            if not solver.done:
                raise ArithmeticError(f"{fit} has not converged in {MAX_PASSES} passes")
            self._solved[fit] = self._trial(fit, solver.best)
        return [self._solved[fit] for fit in fits]

    def models(self, penalties: Sequence[Penalty]) -> dict[Penalty, LogisticModel]:
        """Fit one model per penalty on the full training set."""
        penalties = list(dict.fromkeys(penalties))
        trials = self.solve([FitSpec.of(penalty) for penalty in penalties])
        schema = "trial bigint, state string, effect double"
        split_effects = [
            (index, split.state, effect)
            for index, trial in enumerate(trials)
            for split, effect in zip(
                self._split_states, trial.split_effects, strict=True
            )
        ]
        unsplit_effects = self._per_block(Block.effects, trials, schema)
        effects = unsplit_effects.unionByName(
            literal_table(self._spark, split_effects, schema)
        )
        effects = materialise(effects, "effects")
        models = {}
        for index, (penalty, trial) in enumerate(zip(penalties, trials, strict=True)):
            slopes = trial.common[1:] * trial.scale
            models[penalty] = LogisticModel(
                penalty,
                float(trial.common[0] - slopes @ trial.centre),
                dict(zip(NUMERIC_FEATURES, slopes.tolist(), strict=True)),
                effects.filter(F.col("trial") == index).drop("trial"),
            )
        return models

    def held_out_scores(self, fits: Sequence[FitSpec]) -> DataFrame:
        """Return `label` and `score` for each fit's held-out rows; `trial` indexes into `fits`."""
        schema = "trial bigint, label double, score double"
        return self._per_block(Block.held_out_scores, self.solve(fits), schema)

    def _new_search(self, fit: FitSpec) -> NewtonSolver:
        moments = self._moments[fit.held_out_fold]
        counts, positives = self._split_counts[fit.held_out_fold].T
        intercept = _log_odds(moments.positives, moments.rows)
        # Unpenalised state indicators make the intercept redundant. It is then fixed at the base
        # rate, which is the right prediction for a state with no training rows.
        redundant = fit.ridge == fit.lasso == 0 and moments.several_states
        effects = np.where(
            redundant & (counts > 0), _log_odds(positives, counts) - intercept, 0.0
        )
        ridge, lasso = blocks.effect_penalties(
            counts, moments.rows, fit.ridge, fit.lasso
        )
        has_variance = np.array(moments.scale) > 0
        slope_ridge = np.full(
            len(has_variance), max(moments.rows * fit.ridge, MIN_RIDGE)
        )
        slope_lasso = np.where(has_variance, moments.rows * fit.lasso, np.inf)
        return NewtonSolver(
            start=np.r_[intercept, np.zeros(len(has_variance)), effects],
            ridge=np.r_[0.0, slope_ridge, ridge],
            lasso=np.r_[np.inf if redundant else 0.0, slope_lasso, lasso],
            row_count=moments.rows,
        )

    def _trial(self, fit: FitSpec, coefficients: np.ndarray) -> Trial:
        moments = self._moments[fit.held_out_fold]
        return Trial(
            held_out_fold=fit.held_out_fold,
            row_count=moments.rows,
            ridge=fit.ridge,
            lasso=fit.lasso,
            centre=np.array(moments.centre),
            scale=np.array(moments.scale),
            common=coefficients[:_WIDTH],
            split_effects=coefficients[_WIDTH:],
        )

    def _sum_terms(self, trials: list[Trial]) -> np.ndarray:
        """Sum derivatives in one pass, indexed by trial, split state (unsplit last) and term."""
        schema = "trial bigint, split_slot bigint, terms array<double>"
        sums = (
            self._per_block(Block.derivatives, trials, schema)
            .groupBy("trial", "split_slot")
            .agg(*[F.expr(f"sum(terms[{index}])") for index in range(_TERMS)])
            .toArrow()
        )
        trial, split_slot, *values = (column.to_numpy() for column in sums.columns)
        terms = np.zeros((len(trials), len(self._split_states) + 1, _TERMS))
        terms[trial, split_slot] = np.column_stack(values)
        return terms

    def _per_block(
        self,
        func: Callable[[Block, list[Trial]], pa.Table],
        trials: list[Trial],
        schema: str,
    ) -> DataFrame:
        return self._blocks.mapInArrow(partial(blocks.for_each, func, trials), schema)


def _moments(is_train: Column) -> Column:
    """Build an aggregate of the counts and standardisation statistics of the training rows."""

    def varies(column: Column) -> Column:
        return F.coalesce(F.min(column) < F.max(column), F.lit(False))

    features = [
        F.when(is_train, F.col(name).cast("double")) for name in NUMERIC_FEATURES
    ]
    scales = [
        F.when(varies(x), F.try_divide(F.lit(1), finite(F.stddev(x)))) for x in features
    ]
    return F.struct(
        F.count_if(is_train).alias("rows"),
        F.count_if(is_train & (F.col(LABEL) == 1.0)).alias("positives"),
        varies(F.when(is_train, F.xxhash64("state"))).alias("several_states"),
        F.array(*[F.zeroifnull(finite(F.avg(x))) for x in features]).alias("centre"),
        F.array(*map(F.zeroifnull, scales)).alias("scale"),
    )


def _find_skewed_states(
    rows: DataFrame, row_count: int, filters: Iterable[Column]
) -> list[Row]:
    """Return the states above the hot key threshold, with row and positive counts per filter.

    Their effects are solved on the driver, so exceeding `MAX_SPLIT_STATES` raises `ValueError`.
    """
    threshold = hot_key_threshold(rows.sparkSession)
    if row_count <= threshold:
        return []
    counts = [
        F.array(F.count_if(f), F.count_if(f & (F.col(LABEL) == 1.0))) for f in filters
    ]
    states = (
        rows.groupBy("state")
        .agg(F.count("*").alias("rows"), F.array(*counts).alias("counts"))
        .filter(F.col("rows") > threshold)
        .orderBy(F.desc("rows"), "state")
        .take(MAX_SPLIT_STATES + 1)
    )
    if len(states) > MAX_SPLIT_STATES:
        raise ValueError(
            f"over {MAX_SPLIT_STATES} states are too large for one task; "
            f"raise {HOT_KEY_SETTING} to {states[-1].rows}"
        )
    return states


def _partition_into_blocks(
    rows: DataFrame, row_count: int, split_states: Sequence[Row]
) -> DataFrame:
    """Hash unsplit states into the first blocks and salt split states across dedicated blocks."""
    spark = rows.sparkSession
    num_tasks = task_count(rows.sparkSession)
    rows_per_task = max(math.ceil(row_count / num_tasks), MIN_BLOCK_ROWS)
    rows_per_block = min(rows_per_task, MAX_BLOCK_ROWS, hot_key_threshold(spark))
    unsplit_row_count = row_count - sum(state.rows for state in split_states)
    num_blocks = max(math.ceil(unsplit_row_count / rows_per_block), 1)
    block_id = F.pmod(F.xxhash64("state"), F.lit(num_blocks))
    split_slot = F.lit(NOT_SPLIT)
    if split_states:
        assignments = []
        for slot, state in enumerate(split_states):
            salt_buckets = math.ceil(state.rows / rows_per_block)
            assignments.append((state.state, slot, num_blocks, salt_buckets))
            num_blocks += salt_buckets
        block_id = F.coalesce(
            F.col("_first_block") + salt(rows, F.col("_pieces")), block_id
        )
        split_slot = F.coalesce("_slot", split_slot)
        schema = "state string, _slot int, _first_block int, _pieces int"
        rows = rows.join(
            F.broadcast(literal_table(spark, assignments, schema)), "state", "left"
        )
    return (
        rows.select(
            block_id.cast("int").alias("block"),
            split_slot.alias("split_slot"),
            "state",
            F.col("fold").cast("smallint"),
            F.col(LABEL).cast("tinyint").alias("label"),
            F.struct(*[F.col(name).cast("double") for name in NUMERIC_FEATURES]).alias(
                "features"
            ),
        )
        .repartitionById(min(num_blocks, num_tasks), "block")
        .groupBy("block")
        .applyInArrow(blocks.pack, "packed binary")
    )


def _log_odds(positives: np.ndarray | int, rows: np.ndarray | int) -> np.ndarray:
    """Return the log odds of the positive rate, smoothed to stay finite for a single class."""
    smoothing = LOSS_TOLERANCE / 10 * np.maximum(rows, 1)
    return np.log((positives + smoothing) / (rows - positives + smoothing))
