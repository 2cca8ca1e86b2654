"""Idempotent jobs that ingest calls and keep stored tables up to date."""

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringrank.functions.clock import timestamp_ntz_lit
from ringrank.functions.joins import join_null_safe
from ringrank.operators import changes, rollup, scoring
from ringrank.operators.metrics import PAIR_KEYS, PHONE_METRICS, pair_metrics
from ringrank.operators.outcomes import (
    filter_calls_in_scope,
    classify_calls,
    codes_fingerprint,
)
from ringrank.plans.common import publish_scores, read_call_log, read_outcomes
from ringrank.settings import DEFAULTS, Period, Settings, start_of_day
from ringrank.sources import extracts, landing
from ringrank.sources.files import fingerprint_files
from ringrank.sources.outputs import (
    DatePartitionedTable,
    KeyedTable,
    Ledger,
    OverwriteTable,
)
from ringrank.sources.scratch import materialize, resolve_output_dir
from ringrank.sources.tables import read_table, get_table_path


def _get_input_signature(
    spark: SparkSession, data_dir: str, settings: Settings
) -> dict[str, str]:
    """Fingerprint the inputs that the call log aggregates depend on.

    Call this before reading the log so that newly arrived files are not missed.
    """
    return {
        "log": fingerprint_files(spark, get_table_path(data_dir, "call_log")),
        "codes": codes_fingerprint(read_table(spark, data_dir, "aux_config"), settings),
        "since": settings.since.isoformat(),
    }


def call_log_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    calls_per_commit: int = 20_000_000_000,
    output_dir: str | None = None,
) -> DataFrame:
    """Copy the call log into a table partitioned by call date and return daily control totals.

    A rerun writes only missing or changed partitions. Raises ReconciliationError if the
    copy doesn't match the source.
    """
    table = DatePartitionedTable(
        spark, resolve_output_dir(spark, output_dir), "call_date"
    )
    landing.land_calls(read_table(spark, data_dir, "call_log"), table, calls_per_commit)
    return landing.compute_daily_control_totals(table.read())


def call_extract_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load text extracts from other sites and return the load status of each line.

    The latest valid version of each call is upserted into `<output_dir>/calls`; invalid lines go to
    `<output_dir>/quarantine` with the rejection reason. Reloading a line has no effect.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    calls = KeyedTable(spark, f"{base_dir}/calls", ["call_id"])
    quarantine = KeyedTable(spark, f"{base_dir}/quarantine", ["line_id"])
    parsed = materialize(
        extracts.parse_lines(read_table(spark, data_dir, "call_extract"))
    )

    upserts = extracts.get_latest_versions(parsed)
    if calls.exists():
        upserts = changes.filter_newer_than_stored(upserts, calls.read(), "line_id")
    calls.merge(upserts)
    extracts.quarantine_invalid_lines(parsed, quarantine)
    return extracts.get_line_statuses(parsed, calls.read())


def call_log_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored call log and return the non-deleted calls.

    The first run loads the full log. A merge writes only the changed calls. Calls are soft-deleted
    with `is_deleted`, so that an out-of-order change in a later feed can't restore them.
    """
    table = KeyedTable(spark, resolve_output_dir(spark, output_dir), ["call_id"])
    if not table.exists():
        calls = read_table(spark, data_dir, "call_log")
        table.merge(
            calls.selectExpr(
                "*", "bigint(NULL) AS last_change_id", "false AS is_deleted"
            )
        )
    feed = changes.filter_valid_changes(read_table(spark, data_dir, "call_feed"))
    latest_changes = changes.get_latest_changes(feed)
    table.merge(
        changes.filter_newer_than_stored(latest_changes, table.read(), "last_change_id")
    )
    return table.read().filter("NOT is_deleted").drop("is_deleted")


def daily_pair_rollup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    first_date: date | None = None,
    last_date: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write daily call aggregates per client-phone pair and return the full rollup.

    To backfill late-arriving calls, pass the date range to recompute; other partitions are left
    unchanged. A change to the right-party codes requires a full rebuild.
    """
    table = DatePartitionedTable(
        spark, resolve_output_dir(spark, output_dir), "call_date"
    )
    signature = _get_input_signature(spark, data_dir, settings)
    if first_date or last_date:
        _require_same_rpc_codes(table, signature)
        signature["log"] = "summed up in parts"
    outcomes, dates_to_replace = read_outcomes(spark, data_dir, settings), table.dates()
    if first_date:
        outcomes = outcomes.filter(
            F.col("call_ts") >= timestamp_ntz_lit(start_of_day(first_date))
        )
        dates_to_replace = {day for day in dates_to_replace if day >= first_date}
    if last_date:
        outcomes = outcomes.filter(
            F.col("call_ts") < timestamp_ntz_lit(start_of_day(last_date + timedelta(1)))
        )
        dates_to_replace = {day for day in dates_to_replace if day <= last_date}
    table.replace(
        rollup.aggregate_daily_pairs(outcomes), dates_to_replace, basis=signature
    )
    return table.read().drop("checksum")


def _require_same_rpc_codes(
    rollup_table: DatePartitionedTable, basis: dict[str, str]
) -> None:
    if (
        rollup_table.exists()
        and rollup_table.note("basis", {}).get("codes") != basis["codes"]
    ):
        raise ValueError(
            f"{rollup_table.path} rests on other right-party codes; redo all its dates"
        )


def contact_scores_from_rollup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    rollup_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the `contact_scores` table, aggregating the daily rollup instead of the call log.

    `rollup_dir` is the output directory of `daily_pair_rollup`; the rollup is built if missing. If
    the log files are unchanged since it was built, only two days of the log are read. Otherwise a
    shuffle-free scan compares checksums, and the stale dates are also read from the log.
    Dates that are no longer in the log at all are treated as archived and still count. Raises
    ValueError if the rollup was built with different right-party codes.
    """
    rollup_dir = resolve_output_dir(spark, rollup_dir)
    if not DatePartitionedTable(spark, rollup_dir).exists():
        daily_pair_rollup(spark, data_dir, settings, output_dir=rollup_dir)
    rollup_table = DatePartitionedTable(spark, rollup_dir)
    signature = _get_input_signature(spark, data_dir, settings)
    _require_same_rpc_codes(rollup_table, signature)
    outcomes, log_dates = read_outcomes(
        spark, data_dir, settings
    ), rollup.get_boundary_dates(settings)
    if rollup_table.note("basis") != signature:
        log_dates |= rollup.find_stale_dates(rollup_table.read(), outcomes)
    rollup_dates = {
        day for day in rollup_table.dates() - log_dates if day > settings.since.date()
    }
    first_open_date = Period.month_of(settings.as_of - settings.window).start.date()
    closed_dates = {day for day in rollup_dates if day < first_open_date}
    aggregates = _get_cached_rollup(rollup_table, closed_dates).unionByName(
        rollup_table.read(rollup_dates - closed_dates)
    )
    metrics = rollup.compute_metrics_from_rollup(
        aggregates, outcomes, log_dates, settings
    )
    register = read_table(spark, data_dir, "client_register")
    return publish_scores(metrics, register, settings, output_dir)


def _get_cached_rollup(
    rollup_table: DatePartitionedTable, dates: set[date]
) -> DataFrame:
    """Return one row per pair for the closed months, cached until any of their partitions change."""
    cache = OverwriteTable(rollup_table.spark, f"{rollup_table.path}/closed_months")
    source_dirs = rollup_table.folders(dates)
    if cache.note("origin") != source_dirs:
        cache.publish(
            rollup.merge_daily_rollups(rollup_table.read(dates)),
            notes={"origin": source_dirs},
        )
    return cache.read()


def incremental_rescore(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    refresh_at: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the change feed and refresh the stored scores to a later as-of time.

    The first run stores the scores at `as_of`. `refresh_at` is the new as-of time; it defaults to
    now on the command line, and to the start of the 15th day after the run date in Python. Only
    pairs affected by unapplied changes are re-aggregated. If the log files, the right-party codes
    or `since` have changed since the table was written, all pairs are re-aggregated, so the result
    always matches a full recompute. Returns the table, with each pair's `previous_class`.
    """
    refresh_settings = replace(
        settings,
        as_of=refresh_at or start_of_day(settings.run_date + timedelta(days=15)),
    )
    table = OverwriteTable(spark, resolve_output_dir(spark, output_dir))
    signature = _get_input_signature(spark, data_dir, settings)
    calls = read_call_log(spark, data_dir, settings)
    feed, aux_config, register = (
        read_table(spark, data_dir, name)
        for name in ("call_feed", "aux_config", "client_register")
    )
    if not table.exists():
        metrics = pair_metrics(classify_calls(calls, aux_config, settings), settings)
        initial_scores = scoring.build_scored_table(metrics, register, settings)
        initial_scores = initial_scores.selectExpr(
            "*", "string(NULL) AS previous_class"
        )
        table.publish(initial_scores, notes={"basis": signature})

    journal = _update_change_journal(table, feed)
    outcomes = classify_calls(
        changes.merge_call_changes(calls, journal.read()), aux_config, refresh_settings
    )
    if table.note("basis") == signature:
        affected_pairs = _find_affected_since_refresh(
            table, journal, filter_calls_in_scope(calls, settings)
        )
        metrics = changes.recompute_affected_metrics(
            table.read(), outcomes, affected_pairs, refresh_settings
        )
    else:
        metrics = pair_metrics(outcomes, refresh_settings)

    metadata = {
        "basis": signature,
        "applied": journal.note("batch"),
        "clock": refresh_settings.as_of.isoformat(),
    }
    previous_class_col = (
        "previous_class" if table.note("clock") == metadata["clock"] else "score_class"
    )
    previous_classes = table.read().select(
        *PAIR_KEYS, F.col(previous_class_col).alias("previous_class")
    )
    metrics = join_null_safe(metrics, previous_classes, PAIR_KEYS, "left")
    passthrough_cols = [*PHONE_METRICS, "previous_class"]
    ranked = scoring.rank_pairs(
        metrics, refresh_settings, keep=passthrough_cols, register=register
    )
    return table.publish(
        scoring.select_scored_columns(ranked, "previous_class"), notes=metadata
    )


def _update_change_journal(table: OverwriteTable, feed: DataFrame) -> Ledger:
    """Append unseen changes to the journal under a new `batch` number and return the journal.

    The journal retains the full change history because the feed may be truncated.
    """
    journal = Ledger(table.spark, f"{table.path}/changes")
    new_changes = changes.filter_valid_changes(feed).distinct()
    batch_id = journal.note("batch", -1) + 1
    if journal.exists():
        new_changes = new_changes.join(journal.read(), "change_id", "anti").select(
            *new_changes.columns
        )
    journal.append(new_changes.withColumn("batch", F.lit(batch_id)), batch_id)
    return journal


def _find_affected_since_refresh(
    table: OverwriteTable, journal: Ledger, calls: DataFrame
) -> DataFrame:
    """Return the hashes of the pairs affected by unapplied changes.

    A change record doesn't identify the call's previous pair, so a `call_id` index of the log is
    maintained for the lookup.
    """
    index = OverwriteTable(table.spark, f"{table.path}/owners")
    if index.note("basis") != table.note("basis"):
        pair_hashes = changes.select_pair_hashes(calls).sortWithinPartitions("call_id")
        index.publish(pair_hashes, notes={"basis": table.note("basis")})
    pending_call_ids = (
        journal.read()
        .filter(F.col("batch") > table.note("applied", -1))
        .select("call_id")
    )
    return changes.find_affected_pair_hashes(
        index.read().union(changes.select_pair_hashes(journal.read())), pending_call_ids
    )
