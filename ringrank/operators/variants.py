"""Alternative scoring formulas."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringrank.functions import formula, rates
from ringrank.functions.bands import SUBSTANTIAL_SECS
from ringrank.operators.metrics import PAIR_KEYS, pair_totals
from ringrank.operators.scoring import (
    SCORE_INPUTS,
    SCORE_OUTPUTS,
    rank_pairs,
    score_pairs,
)
from ringrank.settings import Layer, Settings
from ringrank.sources.scratch import materialize

_RATE_COLUMNS = ("answer_rate_phone AS rate_phone", "answer_rate_client AS rate_client")


def rescore_with_rate(
    pairs_df: DataFrame, settings: Settings, estimator: rates.RateEstimator
) -> DataFrame:
    """Score and rank pairs using the given answer rate estimator in both layers."""
    ranked_df = rank_pairs(pairs_df, settings, rate=estimator)
    return ranked_df.selectExpr(
        *PAIR_KEYS, *_RATE_COLUMNS, *SCORE_OUTPUTS, "phone_rank"
    )


def compute_smoothed_scores(
    pairs_df: DataFrame, settings: Settings, prior_attempts: float
) -> DataFrame:
    """Score and rank pairs with answer rates smoothed toward the global answer rate."""
    if prior_attempts < 0:
        raise ValueError(f"prior_attempts must not be negative, got {prior_attempts}")
    pairs_df = materialize(pairs_df.select(*PAIR_KEYS, *SCORE_INPUTS))
    global_rate = pairs_df.selectExpr(
        "sum(answered_phone) / sum(attempts_phone)"
    ).first()[0]
    return rescore_with_rate(
        pairs_df, settings, rates.smoothed_rate(global_rate or 0.0, prior_attempts)
    )


def compute_decayed_scores(
    outcomes_df: DataFrame, settings: Settings, half_life_days: float
) -> DataFrame:
    """Score pairs with time-decayed answer rates: a call's weight halves every `half_life_days`."""
    if half_life_days <= 0:
        raise ValueError(f"half_life_days must be positive, got {half_life_days}")
    age_days = F.greatest(
        F.datediff(F.lit(settings.run_date), F.to_date("call_ts")), F.lit(0)
    )
    weighted_df = outcomes_df.withColumn(
        "weight", F.col("code_rows") * F.pow(0.5, age_days / half_life_days)
    )
    pairs_df = pair_totals(
        weighted_df,
        settings,
        evidence="sum(weight)",
        answers="sum(if(is_answered, weight, 0))",
    ).withColumns(
        {"attempts_phone": F.col("evidence"), "answered_phone": F.col("answers")}
    )
    return score_pairs(pairs_df, settings).selectExpr(
        *PAIR_KEYS,
        "attempts_phone AS evidence",
        *_RATE_COLUMNS,
        "score_phone",
        "score_client",
        "score_final",
    )


def compute_extended_scores(
    pairs_df: DataFrame, settings: Settings, rpc_points: float, talk_points: float
) -> DataFrame:
    """Compute a score that allocates part of its 100 points to right-party contact rate and talk time."""
    standard_points = 100 - rpc_points - talk_points
    if min(rpc_points, talk_points, standard_points) < 0:
        raise ValueError(
            "rpc_points and talk_points must be non-negative and at most 100 together"
        )
    talk_secs = F.least(
        F.greatest("avg_connected_secs_phone", F.lit(0)), F.lit(SUBSTANTIAL_SECS)
    )
    pairs_df = pairs_df.withColumn("talk_factor", talk_secs / SUBSTANTIAL_SECS)
    score = (
        F.col("score_final") * (standard_points / 100)
        + F.col("rpc_rate_phone") * rpc_points
        + F.col("talk_factor") * talk_points
    )
    factor_columns = ["rpc_rate_phone", "talk_factor"]
    scored_df = score_pairs(pairs_df, settings, keep=factor_columns)
    return scored_df.select(
        *PAIR_KEYS, "score_final", *factor_columns, score.alias("extended_score")
    )


def compare_with_previous_formula(
    scored_df: DataFrame, settings: Settings
) -> DataFrame:
    """Compare each pair's score and class with the previous formula, which ignored client recency."""
    old_layer = Layer(settings.weights.client.share, rate=0.7, recency=0.0, relief=0.3)
    old_settings = replace(
        settings, weights=replace(settings.weights, client=old_layer)
    )
    return (
        scored_df.withColumn(
            "old_score_client", formula.layer_score("client", old_settings)
        )
        .withColumn(
            "old_score_final", formula.final_score(old_settings, "old_score_client")
        )
        .withColumn("old_class", formula.score_class(old_settings, "old_score_final"))
        .selectExpr(
            *PAIR_KEYS,
            *(
                "old_score_client",
                "old_score_final",
                "old_class",
                "score_final",
                "score_class",
            ),
            # Labels start with the class letter, so better classes sort first lexicographically.
            """CASE WHEN score_class < old_class THEN 'up'
                    WHEN score_class > old_class THEN 'down'
                    ELSE 'same' END AS class_move""",
        )
    )
