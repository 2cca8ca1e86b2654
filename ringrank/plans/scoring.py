"""The main scoring job, its variants, and standalone jobs for its individual stages."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringrank.functions import phones
from ringrank.functions.clock import timestamp_ntz_lit
from ringrank.operators import metrics, scoring
from ringrank.plans.common import (
    publish_scores,
    read_call_log,
    read_outcomes,
    read_pair_metrics,
    get_run_output,
)
from ringrank.settings import DEFAULTS, Settings, add_months
from ringrank.sources.schemas import CALL_COLUMNS
from ringrank.sources.scratch import resolve_output_dir
from ringrank.sources.tables import read_table


def contact_scores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    log_dir: str | None = None,
    output_dir: str | None = None,
    validate: bool = False,
) -> DataFrame:
    """Score, classify and rank every client-phone pair. This is the main daily job.

    The 30-column table is published under the run date, sorted by descending score. With
    `validate`, it replaces the previous version only if it passes the `score_invariants` checks.
    `log_dir` points to a call table written by a loading job, to score instead of `call_log`.
    """
    pairs = metrics.pair_metrics(
        read_outcomes(spark, data_dir, settings, log_dir), settings
    )
    register = read_table(spark, data_dir, "client_register")
    return publish_scores(pairs, register, settings, output_dir, validate)


def contact_scores_six_months(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    months: int = 6,
    output_dir: str | None = None,
) -> DataFrame:
    """Score over a rolling window of `months` calendar months to exclude stale history."""
    if months < 1:
        raise ValueError(f"months must be at least 1, got {months}")
    rolling_settings = replace(settings, since=add_months(settings.as_of, -months))
    return contact_scores(spark, data_dir, rolling_settings, output_dir=output_dir)


def contact_scores_distinct_codes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Score with the configured codes deduplicated, so that each call is counted once."""
    dedup_settings = replace(settings, count_repeated_codes=False)
    return contact_scores(spark, data_dir, dedup_settings, output_dir=output_dir)


def contact_scores_clean_phones(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Score on normalized phone numbers, excluding those that can't be dialed.

    Scores are written to `<output_dir>/scores` and excluded calls to `<output_dir>/quarantine`.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    outcomes = read_outcomes(spark, data_dir, settings)
    in_scope = read_call_log(spark, data_dir, settings).filter(
        F.col("call_ts") >= timestamp_ntz_lit(settings.since)
    )
    undialable = in_scope.filter(~phones.is_dialable(phones.normalize_phone("phone")))
    get_run_output(spark, f"{base_dir}/quarantine", settings).publish(
        undialable.select(*CALL_COLUMNS)
    )
    dialable = outcomes.withColumn("phone", phones.normalize_phone("phone")).filter(
        phones.is_dialable("phone")
    )
    pairs = metrics.pair_metrics(dialable, settings)
    register = read_table(spark, data_dir, "client_register")
    return publish_scores(pairs, register, settings, f"{base_dir}/scores")


def call_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each in-scope call with its outcome and its weight in the score (`code_rows`)."""
    return read_outcomes(spark, data_dir, settings).selectExpr(
        *(column for column in CALL_COLUMNS if column != "connected"),
        "outcome",
        "code_rows",
    )


def phone_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate calls per client-phone pair: volume, success rates, timing and recent attempts."""
    return metrics.pair_metrics(read_outcomes(spark, data_dir, settings), settings)


def client_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate calls per client across all of the client's phones."""
    clients = metrics.roll_up_clients(read_pair_metrics(spark, data_dir, settings))
    return clients.select("client_id", *metrics.CLIENT_METRICS)


def score_layers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each pair's phone score, client score, final score and class, without ranking."""
    scored = scoring.score_pairs(read_pair_metrics(spark, data_dir, settings), settings)
    return scored.select(*metrics.PAIR_KEYS, *scoring.SCORE_OUTPUTS)


def phone_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each client's phones in dialing order; tied phones get the same `shared_rank`."""
    return scoring.rank_pairs_with_ties(
        read_pair_metrics(spark, data_dir, settings), settings
    )


def score_contributions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each final score into six contribution columns that sum to it."""
    scored = scoring.score_pairs(read_pair_metrics(spark, data_dir, settings), settings)
    return scoring.compute_score_contributions(scored, settings)
