"""Jobs that reconstruct point-in-time scores or forecast future scores."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringrank.operators import mornings, rest, scoring, snapshots
from ringrank.plans.common import read_outcomes
from ringrank.settings import CAPACITY_CUTOFFS, DEFAULTS, Period, Settings
from ringrank.sources.outputs import DatePartitionedTable
from ringrank.sources.scratch import resolve_output_dir

SNAPSHOT_COLUMNS = (
    "snapshot_date",
    "client_id",
    "phone",
    "phone_rank",
    "attempts_phone",
    "days_since_last_phone",
    "attempts_30d_phone",
    *scoring.SCORE_OUTPUTS,
)


def _get_month_starts(settings: Settings) -> list[date]:
    """Return each month start after `since`, through the first of the month after the run month."""
    starts = [Period.month_of(settings.since).end]
    while starts[-1] < settings.month.end:
        starts.append(Period.month_of(starts[-1]).end)
    return [start.date() for start in starts]


def score_snapshots(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    dates: Sequence[date] = (),
    redo: bool = False,
    dates_per_commit: int = 8,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill start-of-day score snapshots for `dates`, by default the first of each month.

    Completed dates are skipped unless `redo` is set, so an interrupted backfill resumes where it
    stopped. A date that starts after `as_of` is stored as provisional and recomputed by the next
    run that requests it. Changed settings are rejected unless all stored dates are recomputed. Each
    commit scans the call log once. Returns the stored rows for the requested dates.
    """
    dates = sorted(set(dates)) or _get_month_starts(settings)
    table = DatePartitionedTable(
        spark, resolve_output_dir(spark, output_dir), "snapshot_date"
    )
    settings_fingerprint = repr(settings.without_clock())
    completed = set(map(date.fromisoformat, table.note("finished", [])))
    if table.exists() and table.note("basis") != settings_fingerprint:
        if not (redo and table.dates() <= set(dates)):
            raise ValueError(
                f"{table.path} was begun with other settings; redo all its dates"
            )
        completed = set()
    pending = dates if redo else sorted(set(dates) - completed)
    outcomes = read_outcomes(spark, data_dir, settings)
    for offset in range(0, len(pending), dates_per_commit):
        batch = pending[offset : offset + dates_per_commit]
        pairs = snapshots.build_pair_snapshots(outcomes, settings, batch)
        ranked = scoring.rank_pairs(pairs, settings, snapshots.SNAPSHOT_CLIENT_KEYS)
        completed = completed - set(batch) | {
            day for day in batch if day <= settings.run_date
        }
        metadata = {
            "basis": settings_fingerprint,
            "finished": sorted(map(str, completed)),
        }
        table.replace(ranked.select(*SNAPSHOT_COLUMNS), batch, **metadata)
    return table.read().filter(F.col("snapshot_date").isin(dates))


def score_drift(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    dates: Sequence[date] = (),
) -> DataFrame:
    """Measure class distribution drift (PSI) between consecutive dates, monthly by default."""
    dates = dates or _get_month_starts(settings)
    outcomes = read_outcomes(spark, data_dir, settings)
    return snapshots.compute_class_drift(
        snapshots.build_scored_snapshots(outcomes, settings, dates), dates
    )


def class_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count pairs by score class transition between the start and end of the run month."""
    dates = [settings.month.start.date(), settings.month.end.date()]
    outcomes = read_outcomes(spark, data_dir, settings)
    return snapshots.count_class_transitions(
        snapshots.build_scored_snapshots(outcomes, settings, dates), *dates
    )


def rest_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    cutoff: float = CAPACITY_CUTOFFS["medium"],
) -> DataFrame:
    """Forecast whether and when each number scoring below `cutoff` recovers after a cooldown.

    The scores from `contact_scores` are projected forward daily, at the run's time of day, assuming
    the client receives no further calls. A number whose projected score never reaches the cutoff is
    marked for permanent exclusion.
    """
    return rest.forecast_recovery_dates(
        read_outcomes(spark, data_dir, settings), settings, cutoff
    )


def call_day_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich each call with its phone metrics, client metrics and score as of the start of day."""
    return mornings.compute_start_of_day_scores(
        read_outcomes(spark, data_dir, settings), settings
    ).select(
        "call_id",
        "client_id",
        "phone",
        "call_ts",
        "outcome",
        "attempts_phone",
        "answer_rate_phone",
        "days_since_last_phone",
        "attempts_30d_phone",
        "answer_rate_client",
        "days_since_last_client",
        "attempts_30d_client",
        "score_final",
        "score_class",
    )


def fatigue_recency_response(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check if answer rates rise with days since the last call and fall with recent attempts."""
    scored = mornings.compute_start_of_day_scores(
        read_outcomes(spark, data_dir, settings), settings
    )
    return mornings.response_by_band(scored, settings)
