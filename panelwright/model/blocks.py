"""Executor-side computations on a single block of training rows.

Given the intercept and slopes, a state's optimal coefficient, its *effect*, depends only on that
state's rows. A block contains whole states, so it solves for their effects locally and returns only
the loss, gradient and Hessian with respect to the few common coefficients.

A state too large for one block is *split*: its effect becomes an additional common coefficient,
and its blocks contain no other states.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOT_SPLIT = -1
NO_FOLD = -1

# Without a penalty, a state whose labels are all equal has no finite optimum. This minimum ridge
# weight caps its margin at about 18, at a cost of about 1e-6 in summed log loss.
MIN_RIDGE = 1e-8

_SATURATED_MARGIN = 50.0
_EFFECT_TOLERANCE = 1e-7
_MAX_EFFECT_STEPS = 200


class Trial(NamedTuple):
    """The settings of one fit and the common coefficients at which to evaluate it.

    `common` holds the intercept and the slopes of the features after subtracting `centre` and
    multiplying by `scale`. `row_count` is the number of training rows across all blocks.
    """

    held_out_fold: int | None
    row_count: int
    ridge: float
    lasso: float
    centre: np.ndarray
    scale: np.ndarray
    common: np.ndarray
    split_effects: np.ndarray


def effect_penalties(
    sizes: np.ndarray, row_count: int, ridge: float, lasso: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ridge and lasso weights of each state effect, scaled to the summed log loss.

    Penalties apply to standardised coefficients, and an indicator's variance is derived from its
    row count. An infinite lasso weight fixes the effect of a constant indicator at 0.
    """
    variance = sizes / max(row_count, 1) * (row_count - sizes) / max(row_count - 1, 1)
    return (
        np.maximum(row_count * ridge * variance, MIN_RIDGE),
        np.where(variance > 0, row_count * lasso * np.sqrt(variance), np.inf),
    )


def pack(rows: pa.Table) -> pa.Table:
    """Serialise a block to a single Arrow IPC binary value to avoid per-row conversion in Spark."""
    encoded = rows["state"].combine_chunks().dictionary_encode()
    table = (
        rows.drop_columns(["block", "state"])
        .combine_chunks()
        .append_column("state", encoded)
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return pa.table({"packed": [sink.getvalue().to_pybytes()]})


def for_each(
    compute: Callable[[Block, list[Trial]], pa.Table],
    trials: list[Trial],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deserialise each packed block and apply the given `Block` method to it."""
    for batch in batches:
        for packed in batch["packed"]:
            block = Block(pa.ipc.open_stream(packed.as_py()).read_all())
            yield from compute(block, trials).to_batches()


class Block:
    """Training rows with the columns `state`, `split_slot`, `fold`, `label` and `features`."""

    def __init__(self, table: pa.Table) -> None:
        encoded = table["state"].combine_chunks()
        self.states = encoded.dictionary
        self.state_of_row = encoded.indices.to_numpy().astype(np.intp)
        self.split_slot = table["split_slot"][0].as_py()
        self.fold = table["fold"].to_numpy()
        self.label = table["label"].to_numpy().astype(float)
        self.features = np.column_stack(
            [x.to_numpy() for x in table["features"].flatten()]
        )
        self._fitted: dict[int | None, _TrainingRows] = {}

    def derivatives(self, trials: list[Trial]) -> pa.Table:
        """Return one row per trial, with the loss, gradient and Hessian flattened into `terms`."""
        return pa.table(
            {
                "trial": np.arange(len(trials)),
                "split_slot": np.full(len(trials), self.split_slot),
                "terms": [self._terms(trial) for trial in trials],
            }
        )

    def effects(self, trials: list[Trial]) -> pa.Table:
        """Return one effect per trial and unsplit state. Split-state effects are in `Trial`."""
        table = pa.table(
            {
                "trial": np.repeat(np.arange(len(trials)), len(self.states)),
                "state": pa.chunked_array([self.states] * len(trials)),
                "effect": np.concatenate([self._effects(trial) for trial in trials]),
            }
        )
        return table if self.split_slot == NOT_SPLIT else table.slice(0, 0)

    def held_out_scores(self, trials: list[Trial]) -> pa.Table:
        """Score each trial's held-out rows. The score is the margin minus the intercept."""
        tables = []
        for trial_id, trial in enumerate(trials):
            is_held_out = self.fold == trial.held_out_fold
            score = (self.features[is_held_out] - trial.centre) @ (
                trial.scale * trial.common[1:]
            )
            score += self._effects(trial)[self.state_of_row[is_held_out]]
            trial_ids = np.full(len(score), trial_id)
            tables.append(
                pa.table(
                    {
                        "trial": trial_ids,
                        "label": self.label[is_held_out],
                        "score": score,
                    }
                )
            )
        return pa.concat_tables(tables)

    def _terms(self, trial: Trial) -> np.ndarray:
        (state, sign, design, sizes), effects = self._fitted_rows(trial), self._effects(
            trial
        )
        margin = trial.common @ design + effects[state]
        residual, weight = _residual_and_weight(margin, sign)
        loss = np.logaddexp(0, -sign * margin).sum()
        weighted = design * weight
        hessian = weighted @ design.T
        if self.split_slot == NOT_SPLIT:
            ridge, lasso = effect_penalties(
                sizes, trial.row_count, trial.ridge, trial.lasso
            )
            is_free = (effects != 0) | (lasso == 0)
            loss += ridge @ effects**2 / 2 + lasso[is_free] @ np.abs(effects[is_free])
            # Free effects are re-optimised as the common coefficients change, which reduces the
            # Hessian to the Schur complement of the effects' diagonal block.
            coupling = np.stack(
                [np.bincount(state, row, len(is_free))[is_free] for row in weighted]
            )
            hessian -= (coupling / (coupling[0] + ridge[is_free])) @ coupling.T
        return np.concatenate([[loss], design @ residual, hessian.ravel()])

    def _effects(self, trial: Trial) -> np.ndarray:
        if self.split_slot != NOT_SPLIT:
            return trial.split_effects[[self.split_slot]]
        state, sign, design, sizes = self._fitted_rows(trial)
        ridge, lasso = effect_penalties(
            sizes, trial.row_count, trial.ridge, trial.lasso
        )
        return _solve_state_effects(state, sign, trial.common @ design, ridge, lasso)

    def _fitted_rows(self, trial: Trial) -> _TrainingRows:
        fold = trial.held_out_fold
        if fold not in self._fitted:
            train_selector = slice(None) if fold is None else self.fold != fold
            state = self.state_of_row[train_selector]
            standardised = (self.features[train_selector] - trial.centre) * trial.scale
            self._fitted[fold] = _TrainingRows(
                state=state,
                sign=2 * self.label[train_selector] - 1,
                design=np.array([np.ones(len(state)), *standardised.T]),
                sizes=np.bincount(state, minlength=len(self.states)),
            )
        return self._fitted[fold]


class _TrainingRows(NamedTuple):
    """Rows not held out. `design` has a row per common coefficient; `sizes` has one per state."""

    state: np.ndarray
    sign: np.ndarray
    design: np.ndarray
    sizes: np.ndarray


def _solve_state_effects(
    state: np.ndarray,
    sign: np.ndarray,
    margin: np.ndarray,
    ridge: np.ndarray,
    lasso: np.ndarray,
) -> np.ndarray:
    """Solve for all state effects using vectorised Newton steps with a bisection fallback."""

    def compute_derivatives(effects: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        residual, weight = _residual_and_weight(margin + effects[state], sign)
        return (
            np.bincount(state, residual, len(ridge)) + ridge * effects,
            np.bincount(state, weight, len(ridge)) + ridge,
        )

    effects = np.zeros(len(ridge))
    gradient, curvature = compute_derivatives(effects)
    is_free = np.abs(gradient) > lasso
    direction = np.where(is_free, -np.sign(gradient), 0.0)
    lasso_gradient = direction * np.where(is_free, lasso, 0.0)
    bound = direction * (np.abs(margin).max(initial=0.0) + _SATURATED_MARGIN)
    low = np.minimum(bound, 0.0)
    high = np.maximum(bound, 0.0)
    for _ in range(_MAX_EFFECT_STEPS):
        step = np.where(is_free, -(gradient + lasso_gradient) / curvature, 0.0)
        if np.abs(step).max() < _EFFECT_TOLERANCE:
            return effects + step
        low = np.where(step > 0, effects, low)
        high = np.where(step < 0, effects, high)
        use_newton = np.abs(step) <= (high - low) / 2
        effects = np.where(use_newton, effects + step, (low + high) / 2)
        gradient, curvature = compute_derivatives(effects)
    raise ArithmeticError(
        f"the states' effects have not converged in {_MAX_EFFECT_STEPS} steps"
    )


def _residual_and_weight(
    margin: np.ndarray, sign: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first two derivatives of each row's log loss. `sign` is 1 for label 1, else -1."""
    with np.errstate(over="ignore"):
        error_prob = 1 / (1 + np.exp(sign * margin))
    return -sign * error_prob, error_prob * (1 - error_prob)
