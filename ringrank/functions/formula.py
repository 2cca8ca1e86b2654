"""Column expressions for the score formula.

A layer is "phone" or "client" and reads the columns `answer_rate_<layer>`,
`days_since_last_<layer>` and `attempts_30d_<layer>`. Nulls propagate to the result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringrank.functions.columns import step_function
from ringrank.settings import SCORE_CLASSES, LAYERS, Settings, decimal_product


def recency(layer: str, settings: Settings, weight: float = 1.0) -> Column:
    """Return the weighted recency factor, which rewards more time since the last call."""
    values = [decimal_product(weight, factor) for factor in settings.recency_factors]
    return step_function(f"days_since_last_{layer}", settings.recency_limits, values)


def relief(layer: str, settings: Settings, weight: float = 1.0) -> Column:
    """Return the weighted relief factor (1 - fatigue), which rewards fewer recent attempts."""
    values = [decimal_product(weight, factor) for factor in settings.relief_factors]
    return step_function(
        f"attempts_30d_{layer}", settings.fatigue_limits(layer), values
    )


def layer_score(layer: str, settings: Settings) -> Column:
    """Compute a layer's score, from 0 to 1."""
    weights = settings.weights.layer(layer)
    return (
        F.col(f"answer_rate_{layer}") * weights.rate
        + recency(layer, settings, weights.recency)
        + relief(layer, settings, weights.relief)
    )


def base_score(layer: str, settings: Settings) -> float:
    """Compute a layer's cold-start score: no answers, the lowest recency band and no fatigue."""
    weights = settings.weights.layer(layer)
    base_recency = decimal_product(weights.recency, settings.recency_factors[-1])
    return base_recency + decimal_product(weights.relief, settings.relief_factors[-1])


def final_score(settings: Settings, client_score_col: str = "score_client") -> Column:
    """Compute the weighted sum of the two layer scores, from 0 to 100."""
    phone = settings.weights.phone
    client = settings.weights.client
    return (
        F.col("score_phone") * phone.share + F.col(client_score_col) * client.share
    ) * 100


def score_class(settings: Settings, score_col: str = "score_final") -> Column:
    """Map an unrounded score to its class label."""
    return step_function(score_col, settings.class_limits, SCORE_CLASSES)


def factors(settings: Settings) -> dict[str, Column]:
    """Return the six unweighted score factors keyed by name, each from 0 to 1."""
    columns = {}
    for layer in LAYERS:
        columns[f"rate_{layer}"] = F.col(f"answer_rate_{layer}")
        columns[f"recency_{layer}"] = recency(layer, settings)
        columns[f"relief_{layer}"] = relief(layer, settings)
    return columns
