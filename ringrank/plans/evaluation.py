"""Jobs that evaluate the performance of the score.

Unless stated otherwise, they backtest the scores as of the start of the run month against that
month's calls.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession

from ringrank.operators import backtest, bootstrap, kpis, scoring, trials
from ringrank.plans.common import read_outcomes, read_pair_metrics
from ringrank.settings import DEFAULTS, Period, Settings, start_of_day
from ringrank.sources.outputs import OverwriteTable
from ringrank.sources.scratch import resolve_output_dir
from ringrank.sources.tables import read_table


def _build_monthly_backtest(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    outcomes = read_outcomes(spark, data_dir, settings)
    return backtest.score_backtest(outcomes, settings, settings.month)


def kpi_scorecard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period | None = None,
    baseline: Period | None = None,
    snapshot_at: datetime | None = None,
    right_party_hits: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the five KPIs for a period along with their targets.

    `period` defaults to the latest month ending on or before the run date. Periods that include
    future dates are rejected, because those days would inflate the attempt reduction. Scores are
    computed as of `snapshot_at`, which defaults to the period start. Call volume is compared with
    `baseline`, which defaults to the previous calendar month. A hit is any answered call, or only a
    right-party contact if `right_party_hits` is set.
    """
    day_end = start_of_day(settings.run_date + timedelta(days=1))
    period = period or Period.month_before(day_end)
    baseline = baseline or Period.month_before(period.start)
    if max(period.end, baseline.end) > day_end:
        raise ValueError(
            f"the periods must end by the end of the run's date, {settings.run_date}"
        )
    outcomes = read_outcomes(spark, data_dir, settings)
    scored = backtest.score_backtest(outcomes, settings, period, snapshot_at)
    folder = f"{resolve_output_dir(spark, output_dir)}/period={period.start.date()}_{period.end.date()}"
    if right_party_hits:
        scored = scored.withColumn("answered", scored["rpc"])
    scorecard = kpis.scorecard(scored, outcomes, period, baseline)
    return OverwriteTable(spark, folder).publish(scorecard.coalesce(1))


def kpi_hit_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the month's answer rate and right-party contact rate for each score class."""
    return kpis.hit_rates(_build_monthly_backtest(spark, data_dir, settings))


def kpi_rpc_by_rank(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the month's right-party contacts by phone rank."""
    outcomes = read_outcomes(spark, data_dir, settings)
    pairs = backtest.backtest_pairs(outcomes, settings, settings.month)
    return kpis.contacts_by_rank(
        scoring.rank_pairs(pairs, settings, keep=backtest.HOLDOUT_COUNT_COLUMNS)
    )


def kpi_confidence_intervals(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    confidence: float = 0.95,
    resamples: int = 2_000,
) -> DataFrame:
    """Bootstrap hit rate confidence intervals per class, allowing for within-client correlation."""
    scored = _build_monthly_backtest(spark, data_dir, settings)
    return bootstrap.bootstrap_hit_rate_intervals(scored, confidence, resamples)


def score_discrimination(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute AUC and KS for the score and its components as predictors of call success."""
    return backtest.compute_discrimination_metrics(
        _build_monthly_backtest(spark, data_dir, settings)
    )


def cutoff_tradeoff(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare calls saved with contacts lost for every score cutoff from 0 to 100."""
    return backtest.cutoff_curve(_build_monthly_backtest(spark, data_dir, settings))


def weight_grid_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    phone_percents: Sequence[int] = (50, 60, 70, 80, 90),
    rate_percents: Sequence[int] = (40, 50, 60, 70, 80),
) -> DataFrame:
    """Backtest a grid of phone layer and answer rate weights on the month's calls."""
    scored = _build_monthly_backtest(spark, data_dir, settings)
    return backtest.evaluate_weight_grid(
        scored, settings, phone_percents, rate_percents
    )


def fallback_effect(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    within_hours: float = 24,
) -> DataFrame:
    """Compare retrying an unanswered top-ranked number with falling back to another number."""
    outcomes = read_outcomes(spark, data_dir, settings)
    return backtest.analyze_retries(
        outcomes, settings, settings.month, timedelta(hours=within_hours)
    )


def control_group_split(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    trial: str = "score-led-dialing",
    control_share: float = 0.1,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each client's trial arm (control or treatment), which is stable across reruns."""
    best_pairs = scoring.get_best_pairs(
        read_pair_metrics(spark, data_dir, settings), settings
    )
    arm = trials.assign_arm(trial, control_share)
    output = OverwriteTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/trial={quote_plus(trial)}"
    )
    return output.publish(
        best_pairs.select("client_id", "score_class", arm.alias("arm"))
    )


def trial_readout(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period | None = None,
) -> DataFrame:
    """Test whether score-led dialing changed attempts and contacts versus the control group."""
    outcomes = read_outcomes(spark, data_dir, settings)
    enrollment = read_table(spark, data_dir, "trial_arms")
    return trials.compare_arms(outcomes, enrollment, period or settings.month)
