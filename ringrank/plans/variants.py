"""Scoring jobs for alternative formulas and contact channels."""

from pyspark.sql import DataFrame, SparkSession

from ringrank.functions.rates import wilson_lower_bound
from ringrank.operators import channels, scoring, variants
from ringrank.plans.common import read_outcomes, read_pair_metrics
from ringrank.settings import DEFAULTS, Settings
from ringrank.sources.tables import read_table


def wilson_scores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    z: float = 1.96,
) -> DataFrame:
    """Score using the Wilson lower bound of each answer rate, to discount small samples."""
    return variants.rescore_with_rate(
        read_pair_metrics(spark, data_dir, settings), settings, wilson_lower_bound(z)
    )


def smoothed_scores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    prior_attempts: float = 5,
) -> DataFrame:
    """Score with answer rates smoothed by `prior_attempts` pseudo-attempts at the overall rate."""
    return variants.compute_smoothed_scores(
        read_pair_metrics(spark, data_dir, settings), settings, prior_attempts
    )


def decayed_scores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    half_life_days: float = 30,
) -> DataFrame:
    """Score with exponential time decay, so old answers don't inflate an inactive number's rate."""
    return variants.compute_decayed_scores(
        read_outcomes(spark, data_dir, settings), settings, half_life_days
    )


def extended_scores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    rpc_points: float = 10,
    talk_points: float = 10,
) -> DataFrame:
    """Extend the score with right-party contact rate and talk time."""
    pairs = read_pair_metrics(spark, data_dir, settings)
    return variants.compute_extended_scores(pairs, settings, rpc_points, talk_points)


def formula_version_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show which pairs changed class when recency was added to the client layer."""
    scored = scoring.score_pairs(read_pair_metrics(spark, data_dir, settings), settings)
    return variants.compare_with_previous_formula(scored, settings)


def channel_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score and rank numbers separately for calls, chat templates and text messages."""
    messages = read_table(spark, data_dir, "message_log")
    pairs = channels.channel_pairs(
        read_outcomes(spark, data_dir, settings), messages, settings
    )
    return scoring.rank_pairs(pairs, settings, channels.CHANNEL_CLIENT_KEYS).select(
        *channels.CHANNEL_CLIENT_KEYS,
        "phone",
        "attempts_phone",
        "answered_phone",
        *scoring.SCORE_OUTPUTS,
        "phone_rank",
    )
