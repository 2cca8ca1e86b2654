"""Shared model fitting utilities. Spark aggregates the calls; only the sums reach the driver."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringrank.functions import formula
from ringrank.functions.clock import timestamp_ntz_lit
from ringrank.functions.columns import named_exprs
from ringrank.settings import Settings

# Maps a parameter vector to its (loss, gradient, Hessian).
Objective = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]


class ConvergenceError(ArithmeticError):
    """Raised when a fit fails to converge to the required tolerance."""


def split_train_test(scored_calls: DataFrame, settings: Settings) -> DataFrame:
    """Return calls up to the end of the run month, flagging that month's calls with `is_test`."""
    call_ts, month = F.col("call_ts"), settings.month
    eligible_calls = scored_calls.filter(call_ts < timestamp_ntz_lit(month.end))
    return eligible_calls.withColumn(
        "is_test", call_ts >= timestamp_ntz_lit(month.start)
    )


def build_factor_examples(scored_calls: DataFrame, settings: Settings) -> DataFrame:
    """Build train and test examples from scored calls: six factors and a 0/1 `answered` label."""
    factors = (factor.alias(name) for name, factor in formula.factors(settings).items())
    examples = split_train_test(scored_calls, settings).filter(
        "score_final IS NOT NULL"
    )
    return examples.select(
        *factors, F.col("is_answered").cast("long").alias("answered"), "is_test"
    )


def normal_equations(features: Sequence[str], weight: str, target: str) -> list[Column]:
    """Return aggregates for the weighted Gram matrix `gram` (X'WX) and the vector `cross` (X'y)."""

    def weighted_sums_sql(multiplier: str) -> str:
        return f"array({', '.join(f'sum({multiplier} * {feature})' for feature in features)})"

    gram_rows = (weighted_sums_sql(f"({weight}) * {feature}") for feature in features)
    return named_exprs(
        gram=f"array({', '.join(gram_rows)})", cross=weighted_sums_sql(f"({target})")
    )


def minimize(
    objective: Objective, initial_params: np.ndarray, max_steps: int = 100
) -> np.ndarray:
    """Run Newton's method with a backtracking line search, always along a descent direction."""
    params, (loss, gradient, hessian) = initial_params, objective(initial_params)
    for _ in range(max_steps):
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        step = eigenvectors @ (
            eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), 1e-12)
        )
        step /= max(1.0, np.abs(step).max() / 8)
        while np.abs(step).max() > 1e-6:
            trial = objective(params - step)
            if trial[0] <= loss + 1e-12 * abs(loss):
                break
            step /= 2
        else:
            return params - step
        params, (loss, gradient, hessian) = params - step, trial
    raise ConvergenceError(f"Newton's method did not settle in {max_steps} steps")
