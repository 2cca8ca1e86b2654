"""Fit score weights to observed call outcomes and persist them between runs."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ringrank.functions.columns import named_exprs
from ringrank.models.fitting import build_factor_examples, normal_equations
from ringrank.settings import DEFAULTS, FACTORS, Settings, Weights
from ringrank.sources.outputs import CommitLog


@dataclass(frozen=True)
class SquaredLoss:
    """Sufficient statistics of a set of calls, giving the mean squared error of any weights."""

    gram: np.ndarray
    cross: np.ndarray
    answer_rate: float

    def of(self, weights: Mapping[str, float]) -> float:
        vector = np.array([weights[name] for name in FACTORS])
        return float(
            vector @ self.gram @ vector - 2 * vector @ self.cross + self.answer_rate
        )

    def best_weights(self) -> dict[str, float]:
        """Return the non-negative weights summing to 1 that exactly minimize the loss.

        The optimum solves the equality-constrained problem for some subset of the factors. There
        are only 63 subsets, so all are searched.
        """
        feasible = []
        for size in range(1, len(FACTORS) + 1):
            for subset in map(list, combinations(range(len(FACTORS)), size)):
                ones = np.ones((size, 1))
                kkt_matrix = np.block(
                    [[self.gram[np.ix_(subset, subset)], ones], [ones.T, 0]]
                )
                vector = np.zeros(len(FACTORS))
                vector[subset] = np.linalg.lstsq(
                    kkt_matrix, np.append(self.cross[subset], 1)
                )[0][:size]
                if vector.min() >= 0:
                    feasible.append(
                        dict(zip(FACTORS, (vector / vector.sum()).tolist()))
                    )
        return min(feasible, key=self.of)


@dataclass(frozen=True)
class Calibration:
    """Weights fitted on calls before the run month, and the test loss on that month's calls."""

    fitted: dict[str, float]
    test: SquaredLoss | None

    def test_loss(self, weights: Mapping[str, float]) -> float | None:
        return self.test.of(weights) if self.test else None


def calibrate(scored_calls: DataFrame, settings: Settings) -> Calibration:
    """Fit the weights in a single pass. Keep the current weights if the training set is empty."""
    moments = build_factor_examples(scored_calls, settings).groupBy("is_test")
    moments = moments.agg(
        *named_exprs(calls="count(1)", answer_rate="avg(answered)"),
        *normal_equations(FACTORS, weight="1", target="answered"),
    )
    losses = {
        row.is_test: SquaredLoss(
            np.array(row.gram) / row.calls,
            np.array(row.cross) / row.calls,
            row.answer_rate,
        )
        for row in moments.collect()
    }
    train_loss = losses.get(False)
    fitted = train_loss.best_weights() if train_loss else settings.weights.effective()
    return Calibration(fitted, losses.get(True))


def save_weights(spark: SparkSession, path: str, weights: Weights) -> None:
    """Save `weights` as the active version at `path`, retaining earlier versions."""
    CommitLog(spark, path).commit({"weights": asdict(weights)})


def load_weights(
    spark: SparkSession, path: str, default: Weights | None = None
) -> Weights:
    """Load the active weights from `path`. If none exist, return `default` if given, else raise."""
    if record := CommitLog(spark, path).record:
        return DEFAULTS.overridden(record).weights
    if default is None:
        raise FileNotFoundError(f"no weights have been saved at {path}")
    return default
