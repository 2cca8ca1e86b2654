"""Answer rate estimators based on answer and attempt counts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps the (answered, attempts) columns to a rate column.
RateEstimator = Callable[[Column, Column], Column]


def plain_rate(answered: Column, attempts: Column) -> Column:
    """Return answered / attempts, with 0 for zero attempts and null for null counts."""
    return F.when(attempts == 0, 0.0).otherwise(answered / attempts)


def wilson_lower_bound(z: float) -> RateEstimator:
    """Return an estimator for the Wilson (1927) score interval's lower bound at z-score `z`."""

    def estimate_rate(answered: Column, attempts: Column) -> Column:
        n = attempts.cast("double")
        p = answered / n
        margin = F.sqrt(p * (1 - p) / n + z * z / (4 * n * n)) * z
        return F.when(
            answered > 0, (p + z * z / (2 * n) - margin) / (1 + z * z / n)
        ).otherwise(0.0)

    return estimate_rate


def smoothed_rate(prior: Column | float, strength: Column | float) -> RateEstimator:
    """Return an estimator that smooths the rate toward `prior` with `strength` pseudo-attempts."""
    return lambda answered, attempts: (answered + strength * prior) / (
        attempts + strength
    )
