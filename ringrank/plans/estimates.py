"""Approximate aggregation jobs that trade a small, bounded error for much less shuffling."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ringrank.operators import estimates, scoring
from ringrank.plans.common import read_calls, read_outcomes, read_pair_metrics
from ringrank.settings import DEFAULTS, Settings


def approx_campaign_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct clients and phone numbers dialed by campaign, by month and by both."""
    return estimates.campaign_reach(read_calls(spark, data_dir, settings))


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate, for each day, the distinct clients dialed and reached within the fatigue window.

    Dates range from the first with a full lookback window to the day after the run date.
    """
    end_date = settings.run_date + timedelta(days=1)
    start_date = min(settings.since.date() + settings.window, end_date)
    return estimates.rolling_reach(
        read_outcomes(spark, data_dir, settings), settings, start_date, end_date
    )


def approx_score_cutoffs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    step_percent: int = 5
) -> DataFrame:
    """Estimate the score cutoff that selects a given share of clients for dialing."""
    best_pairs = scoring.get_best_pairs(
        read_pair_metrics(spark, data_dir, settings), settings
    )
    return estimates.score_cutoffs(best_pairs, step_percent)


def approx_talk_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate talk time percentiles, which are robust to outliers like lines left open for days."""
    return estimates.talk_time_quantiles(read_outcomes(spark, data_dir, settings))


def approx_overdialed_numbers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    min_share: float = 0.001
) -> DataFrame:
    """Find heavy hitters (test lines, placeholders) with at least `min_share` of attempts each."""
    return estimates.frequent_numbers(read_calls(spark, data_dir, settings), min_share)
