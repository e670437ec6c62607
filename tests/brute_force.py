"""Dense, single-machine reference implementations of the model, derived from the definitions."""

from __future__ import annotations

import numpy as np
import pandas as pd

from panelwright.model.features import NUMERIC_FEATURES
from panelwright.model.logistic import LogisticModel, Penalty


def pairwise_auc(labels, scores) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((diffs > 0).mean() + (diffs == 0).mean() / 2) if diffs.size else None


def sigmoid(margin):
    return np.exp(-np.logaddexp(0, -margin))


class DenseLogisticObjective:
    """Logistic objective over a dense design matrix, ordered as intercept, states, features."""

    def __init__(self, rows: pd.DataFrame, penalty: Penalty) -> None:
        self.states = sorted(set(rows.state))
        self.penalty = penalty
        self.x = self.design(rows)
        self.y = rows.highercrime.to_numpy()
        self.spread = np.where(
            np.ptp(self.x, axis=0) > 0, self.x.std(axis=0, ddof=1), 0.0
        )

    def design(self, rows: pd.DataFrame) -> np.ndarray:
        indicators = rows.state.to_numpy()[:, None] == np.array(
            self.states, dtype=object
        )
        features = rows[list(NUMERIC_FEATURES)].to_numpy(float)
        return np.column_stack([np.ones(len(rows)), indicators, features])

    def coefficients_of(self, model: LogisticModel) -> np.ndarray:
        effects = dict(model.effects.select("state", "effect").collect())
        return np.array(
            [model.intercept, *map(effects.get, self.states), *model.slopes.values()]
        )

    def objective(self, coefficients: np.ndarray) -> float:
        margin = self.x @ coefficients
        scaled = self.spread * coefficients
        loss = np.logaddexp(0, np.where(self.y == 1, -margin, margin)).mean()
        ridge = self.penalty.ridge
        lasso = self.penalty.lasso
        return loss + ridge * scaled @ scaled / 2 + lasso * abs(scaled).sum()

    def optimality_gap(self, coefficients: np.ndarray) -> float:
        """Return the largest KKT violation over the standardised coefficients; 0 at the optimum."""
        non_constant = self.spread > 0
        residual = sigmoid(self.x @ coefficients) - self.y
        scaled = (self.spread * coefficients)[non_constant]
        grad = (
            self._standardised()[:, 1:].T @ residual / len(self.y)
            + self.penalty.ridge * scaled
        )
        zero_gap = np.maximum(abs(grad) - self.penalty.lasso, 0)
        nonzero_gap = abs(grad + self.penalty.lasso * np.sign(scaled))
        return np.where(scaled == 0, zero_gap, nonzero_gap).max(
            initial=abs(residual.mean())
        )

    def ridge_probabilities(self, rows: pd.DataFrame) -> np.ndarray:
        """Fit a ridge-penalised model with undamped Newton steps and predict probabilities."""
        z = self._standardised()
        ridge = np.r_[0.0, np.full(z.shape[1] - 1, self.penalty.ridge)]
        scaled = np.zeros(z.shape[1])
        for _ in range(12):
            p = sigmoid(z @ scaled)
            hessian = (z.T * (p * (1 - p))) @ z / len(z) + np.diag(ridge)
            scaled -= np.linalg.solve(
                hessian, z.T @ (p - self.y) / len(z) + ridge * scaled
            )
        return sigmoid(self._standardised(self.design(rows)) @ scaled)

    def _standardised(self, x: np.ndarray | None = None) -> np.ndarray:
        x = self.x if x is None else x
        non_constant = self.spread > 0
        centred = (x - self.x.mean(axis=0))[:, non_constant]
        return np.column_stack([np.ones(len(x)), centred / self.spread[non_constant]])
