"""Trust-region Newton solver for the common coefficients, using derivatives summed over blocks."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

LOSS_TOLERANCE = 1e-9

_INITIAL_TRUST_RADIUS = 4.0
_DAMPINGS = (0.0, *np.exp2(np.arange(-30.0, 20.0)))


@dataclass(frozen=True)
class Hessian:
    """Block-structured Hessian over the intercept and slopes, followed by split-state effects.

    Effects have no cross terms with each other, so their block is stored as a `diagonal`. Each
    effect has one row in `coupling` holding its cross terms with the small `dense` block.
    """

    dense: np.ndarray
    coupling: np.ndarray
    diagonal: np.ndarray

    def plus_diagonal(self, values: np.ndarray) -> Hessian:
        head, tail = np.split(values, [len(self.dense)])
        return replace(
            self, dense=self.dense + np.diag(head), diagonal=self.diagonal + tail
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        head, tail = np.split(vector, [len(self.dense)])
        return np.r_[
            self.dense @ head + tail @ self.coupling,
            self.coupling @ head + self.diagonal * tail,
        ]

    def solve(self, rhs: np.ndarray, is_free: np.ndarray) -> np.ndarray:
        """Solve the linear system for the free coordinates, leaving the others at 0."""
        width = len(self.dense)
        inv_diagonal = is_free[width:] / self.diagonal
        is_free_dense = is_free[:width]
        scaled_coupling = self.coupling.T * inv_diagonal
        schur = (self.dense - scaled_coupling @ self.coupling)[is_free_dense][
            :, is_free_dense
        ]
        reduced_rhs = (rhs[:width] - scaled_coupling @ rhs[width:])[is_free_dense]
        head = np.zeros(width)
        head[is_free_dense] = np.linalg.lstsq(schur, reduced_rhs, rcond=1e-14)[0]
        return np.r_[head, (rhs[width:] - self.coupling @ head) * inv_diagonal]


@dataclass(frozen=True)
class Derivatives:
    """The summed loss, gradient and Hessian at a point."""

    loss: float
    gradient: np.ndarray
    hessian: Hessian

    @classmethod
    def from_terms(cls, terms: np.ndarray, width: int) -> Derivatives:
        """Build from summed block terms: one row per split state, then one for all other states.

        Within its own rows, a split state's effect has the same derivatives as the intercept.
        """
        gradients = terms[:, 1 : 1 + width]
        hessians = terms[:, 1 + width :].reshape(-1, width, width)
        return cls(
            terms[:, 0].sum(),
            np.r_[gradients.sum(axis=0), gradients[:-1, 0]],
            Hessian(hessians.sum(axis=0), hessians[:-1, 0], hessians[:-1, 0, 0]),
        )


class NewtonSolver:
    """Minimises loss + ridge * x**2 / 2 + lasso * |x| using a trust-region Newton method.

    Evaluate the derivatives at `trial`, pass them to `advance`, and repeat until `done`; `best` is
    then the minimiser. The caller does the evaluation so that multiple solvers can share one pass
    over the data. An infinite lasso weight fixes a coordinate at its initial value.
    """

    def __init__(
        self, start: np.ndarray, ridge: np.ndarray, lasso: np.ndarray, row_count: int
    ) -> None:
        self.best = self.trial = start
        self.done = False
        self._fixed = np.isinf(lasso)
        self._ridge = ridge
        self._lasso = np.where(self._fixed, 0.0, lasso)
        self._row_count = row_count
        self._radius = _INITIAL_TRUST_RADIUS
        self._at_best: Derivatives | None = None
        self._expected_gain = 0.0

    def advance(self, derivatives: Derivatives) -> None:
        """Accept the trial point if it reduces the penalised loss, then propose the next one."""
        point, ridge = self.trial, self._ridge
        penalised = Derivatives(
            derivatives.loss
            + (ridge * point**2 / 2 + self._lasso * np.abs(point)).sum(),
            derivatives.gradient + ridge * point,
            derivatives.hessian.plus_diagonal(ridge),
        )
        gain = self._at_best.loss - penalised.loss if self._at_best else np.inf
        step_norm = np.abs(point - self.best).max()
        if gain > 0.75 * self._expected_gain:
            self._radius = max(self._radius, 2 * step_norm)
        elif not gain > 0.25 * self._expected_gain:
            self._radius = step_norm / 3
        if gain > 0:
            self.best, self._at_best = point, penalised
        self._expected_gain, step = self._most_promising_step()
        self.trial = self.best + step
        self.done = self._expected_gain <= LOSS_TOLERANCE * self._row_count

    def _most_promising_step(self) -> tuple[float, np.ndarray]:
        """Damp the Newton step to fit the trust region, shrinking low-curvature directions first."""
        gradient = self._at_best.gradient
        hessian = self._at_best.hessian
        orthant = np.where(self.best == 0, -np.sign(gradient), np.sign(self.best))
        subgradient = gradient + self._lasso * orthant
        is_free = ~self._fixed & ((self.best != 0) | (np.abs(gradient) >= self._lasso))
        candidates = [(0.0, np.zeros_like(subgradient))]
        for damping in _DAMPINGS:
            damped = hessian.plus_diagonal(
                np.full_like(subgradient, damping * self._row_count)
            )
            step, is_clamped = self._step_without_sign_change(
                damped, subgradient, orthant, is_free
            )
            if np.abs(step).max() <= self._radius:
                candidates.append(
                    (-step @ (subgradient + hessian.times(step) / 2), step)
                )
                if not is_clamped.any():
                    break
        return max(candidates, key=lambda candidate: candidate[0])

    def _step_without_sign_change(
        self,
        hessian: Hessian,
        subgradient: np.ndarray,
        orthant: np.ndarray,
        is_free: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Clamp lasso coefficients that cross 0, where the gradient jumps, and re-solve the rest."""
        is_clamped = np.zeros_like(is_free)
        while True:
            to_zero = np.where(is_clamped, -self.best, 0.0)
            step = to_zero - hessian.solve(
                subgradient + hessian.times(to_zero), is_free & ~is_clamped
            )
            crosses_zero = (self._lasso > 0) & ((self.best + step) * orthant < 0)
            if not crosses_zero.any():
                return step, is_clamped
            is_clamped |= crosses_zero
