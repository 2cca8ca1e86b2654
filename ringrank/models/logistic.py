"""Logistic regression that predicts whether a call is answered from the six score factors."""

import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringrank.functions import formula
from ringrank.functions.columns import named_exprs, sum_columns
from ringrank.models.fitting import build_factor_examples, minimize, normal_equations
from ringrank.models.saved import load_record, save_record
from ringrank.settings import FACTORS, Settings
from ringrank.sources.scratch import materialize


@dataclass(frozen=True)
class LogisticModel:
    """Linear model of the log odds of an answer, with an intercept and a coefficient per factor."""

    intercept: float
    coefficients: dict[str, float]

    def probability(self, settings: Settings) -> Column:
        """Return the predicted answer probability. Requires the metric columns of both layers."""
        return 1 / (1 + F.exp(-self.log_odds(formula.factors(settings))))

    def log_odds(self, factors: dict[str, Column]) -> Column:
        terms = (factors[name] * value for name, value in self.coefficients.items())
        return sum(terms, F.lit(self.intercept))


def fit_logistic(scored_calls: DataFrame, settings: Settings) -> LogisticModel | None:
    """Fit on calls before the run month. Return None unless both label classes are present.

    The loss is the summed log loss plus an L2 penalty of half the squared coefficients. With seven
    parameters, Newton's method needs a few passes where L-BFGS needs dozens, and each pass scans
    only the distinct factor combinations.
    """
    examples = materialize(
        build_factor_examples(scored_calls, settings)
        .filter("NOT is_test")
        .groupBy(*FACTORS)
        .agg(*named_exprs(calls="count(1)"), *sum_columns("answered"))
    )
    calls, answered = examples.agg(*sum_columns("calls", "answered")).first()
    if not answered or answered == calls:
        return None
    factors = {name: F.col(name) for name in FACTORS}
    penalty = np.diag([0.0] + [1.0] * len(FACTORS))
    agg_exprs = [
        *named_exprs(
            loss="sum(calls * (greatest(z, 0) + log1p(exp(-abs(z)))) - answered * z)"
        ),
        *normal_equations(
            ["1", *FACTORS], "calls * p * (1 - p)", target="calls * p - answered"
        ),
    ]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        predictions = examples.withColumn(
            "z", _model_from_params(params).log_odds(factors)
        )
        totals = (
            predictions.withColumn("p", F.expr("1 / (1 + exp(-z))"))
            .agg(*agg_exprs)
            .first()
        )
        l2_gradient = penalty @ params
        return (
            totals.loss + params @ l2_gradient / 2,
            totals.cross + l2_gradient,
            totals.gram + penalty,
        )

    initial_params = np.array(
        [math.log(answered / (calls - answered))] + [0.0] * len(FACTORS)
    )
    return _model_from_params(minimize(objective, initial_params))


def _model_from_params(params: np.ndarray) -> LogisticModel:
    intercept, *coefficients = params.tolist()
    return LogisticModel(intercept, dict(zip(FACTORS, coefficients)))


def answer_probability(model: LogisticModel | None, settings: Settings) -> Column:
    """Return the predicted answer probability, or null if there is no model."""
    return model.probability(settings) if model else F.lit(None).cast("double")


def save_logistic(spark: SparkSession, path: str, model: LogisticModel | None) -> None:
    """Save `model` as the active model at `path`. See `save_record` for how None is handled."""
    save_record(spark, path, asdict(model) if model else {})


def load_logistic(spark: SparkSession, path: str) -> LogisticModel | None:
    """Load the active model from `path`."""
    record = load_record(spark, path)
    return LogisticModel(**record) if record else None
