"""Cumulative-link ordinal regression (McCullagh 1980), fitted on a bounded sparse sample.

Ordered thresholds map a single score to grades: P(grade > k) = sigmoid(score - threshold[k]).
The parameter vector `params` holds the weights followed by the thresholds.
"""

from dataclasses import dataclass

import numpy as np

from ringrank.models.fitting import ConvergenceError

MAX_STEPS = 1_000

# Maximum number of zero weights that can enter the free set per iteration.
_ADMITTED = 25
_ROWS_AT_ONCE = 2_048


@dataclass(frozen=True)
class Examples:
    """Training examples: `grades` (consecutive labels from 0) and a sparse COO feature matrix."""

    grades: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], len(self.grades)
        )

    def loss(self, params: np.ndarray) -> float:
        """Return the negative log-likelihood, or infinity unless thresholds strictly increase."""
        if (np.diff(params[self.width :]) <= 0).any():
            return np.inf
        return -sum(log_factor.sum() for log_factor in self._log_factors(params))

    def gradient(self, params: np.ndarray) -> np.ndarray:
        p_above, p_below, gap_factor = np.exp(self._log_factors(params))
        weight_grad = np.bincount(
            self.columns, self.values * (p_above - p_below)[self.rows], self.width
        )
        lower, upper = self._own_cuts()
        return np.r_[
            weight_grad,
            (1 / gap_factor - p_above) @ lower + (p_below - 1 / gap_factor) @ upper,
        ]

    def hessian(self, params: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the Hessian for the weights of `features` (must be sorted) and all thresholds."""
        p_above, p_below, gap_factor = np.exp(self._log_factors(params))[:, :, None]
        lower_curvature = p_above * (1 - p_above)
        upper_curvature = p_below * (1 - p_below)
        lower, upper = self._own_cuts()
        threshold_curvature = lower_curvature * lower + upper_curvature * upper
        gap = upper - lower
        threshold_hessian = np.diag(threshold_curvature.sum(axis=0)) + gap.T @ (
            gap * (1 - gap_factor) / gap_factor**2
        )
        weight_rows = np.zeros((len(features), len(features) + len(threshold_hessian)))
        for start in range(0, len(self.grades), _ROWS_AT_ONCE):
            block = slice(start, min(start + _ROWS_AT_ONCE, len(self.grades)))
            dense = self._dense(block, features)
            weight_rows += (
                dense.T
                @ np.c_[
                    dense * (lower_curvature + upper_curvature)[block],
                    -threshold_curvature[block],
                ]
            )
        return np.r_[
            weight_rows, np.c_[weight_rows[:, len(features) :].T, threshold_hessian]
        ]

    def _log_factors(
        self, params: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logs of the three factors of each example's likelihood.

        These are P(above the lower threshold), P(below the upper threshold), and a factor that
        depends on the gap between the two thresholds.
        """
        thresholds = np.r_[-np.inf, params[self.width :], np.inf]
        scores = self.scores(params)
        return (
            -np.logaddexp(0, thresholds[self.grades] - scores),
            -np.logaddexp(0, scores - thresholds[self.grades + 1]),
            np.log(-np.expm1(-np.diff(thresholds)))[self.grades],
        )

    def _own_cuts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return indicator matrices for the lower and upper thresholds of each example's grade."""
        one_hot = np.eye(self.grades.max() + 1)[self.grades]
        return one_hot[:, 1:], one_hot[:, :-1]

    def _dense(self, block: slice, features: np.ndarray) -> np.ndarray:
        indices = np.flatnonzero((self.rows >= block.start) & (self.rows < block.stop))
        indices = indices[np.isin(self.columns[indices], features)]
        dense = np.zeros((block.stop - block.start, len(features)))
        coords = self.rows[indices] - block.start, features.searchsorted(
            self.columns[indices]
        )
        dense[coords] = self.values[indices]
        return dense


def fit_ordinal(
    examples: Examples, lasso: float, ridge: float, tolerance: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and increasing thresholds by penalized maximum likelihood.

    Word and stem features are highly correlated, so gradient descent converges slowly. This uses an
    active-set Newton method over the few nonzero weights and the zero weights with the most
    negative gradients. `ridge` must be positive.
    """
    is_weight = np.arange(examples.width + examples.grades.max()) < examples.width
    lower_bounds = np.where(is_weight, 0, -np.inf)

    def objective(params: np.ndarray) -> float:
        return (
            examples.loss(params)
            + (lasso + ridge / 2 * params[is_weight]) @ params[is_weight]
        )

    grade_cdf = np.cumsum(np.bincount(examples.grades))[:-1] / len(examples.grades)
    params = np.r_[np.zeros(examples.width), np.log(grade_cdf / (1 - grade_cdf))]
    for _ in range(MAX_STEPS):
        grad = examples.gradient(params) + (lasso + ridge * params) * is_weight
        is_free = params > lower_bounds
        kkt_violations = np.flatnonzero(~is_free & (grad < -tolerance))
        if not len(kkt_violations) and np.abs(grad[is_free]).max() < tolerance:
            return params[is_weight], params[~is_weight]
        is_free[kkt_violations[np.argsort(grad[kkt_violations])[:_ADMITTED]]] = True
        hessian = examples.hessian(params, np.flatnonzero(is_free & is_weight))
        hessian += ridge * np.diag(is_weight[is_free])
        step = np.zeros_like(params)
        max_objective = objective(params) * (1 + 1e-12)
        step[is_free] = _bounded_newton_step(
            hessian, grad[is_free], (lower_bounds - params)[is_free]
        )
        while objective(params + step) > max_objective:
            step /= 2
        params = np.maximum(params + step, lower_bounds)
    raise ConvergenceError(
        f"the ordinal regression did not settle in {MAX_STEPS} steps"
    )


def _bounded_newton_step(
    hessian: np.ndarray, grad: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Step toward the quadratic model's minimum, fixing each coordinate that reaches its bound."""
    step = np.zeros_like(grad)
    free_idx = np.arange(len(grad))
    while True:
        direction = np.linalg.solve(
            hessian[np.ix_(free_idx, free_idx)], -(grad + hessian @ step)[free_idx]
        )
        step_limits = np.divide(
            (lower_bounds - step)[free_idx],
            direction,
            np.ones_like(direction),
            where=direction < 0,
        )
        blocking_idx = step_limits.argmin()
        step[free_idx] += min(step_limits[blocking_idx], 1) * direction
        if step_limits[blocking_idx] >= 1:
            return step
        step[free_idx[blocking_idx]] = lower_bounds[free_idx[blocking_idx]]
        free_idx = np.delete(free_idx, blocking_idx)
