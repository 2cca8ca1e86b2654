"""Incremental loading of the call log into a table partitioned by call date."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringrank.functions.clock import is_on_dates
from ringrank.functions.columns import named_exprs
from ringrank.sources.outputs import DatePartitionedTable
from ringrank.sources.schemas import CALL_COLUMNS


class ReconciliationError(RuntimeError):
    """Raised when the target table doesn't match its source."""


class Fingerprint(NamedTuple):
    """The call count and a checksum over all call columns for one date."""

    calls: int = 0
    checksum: int = 0


def land_calls(
    calls: DataFrame, table: DatePartitionedTable, calls_per_commit: int
) -> None:
    """Sync `table` with `calls`, writing only the date partitions that are missing or changed.

    Partitions are committed in batches of about `calls_per_commit` calls, so an interruption loses
    at most one batch. The table is then read back and reconciled with the source.
    """
    dated_calls = calls.withColumn(table.date_column, F.to_date("call_ts"))
    source_fingerprints = compute_fingerprints(calls)
    stale_dates = _find_mismatched_dates(
        source_fingerprints,
        compute_fingerprints(table.read()) if table.exists() else {},
    )
    for batch in _batch_dates(stale_dates, source_fingerprints, calls_per_commit):
        table.replace(dated_calls.filter(is_on_dates("call_ts", batch)), batch)
    if not table.exists():
        table.replace(dated_calls)
    if stale_dates and (
        mismatches := _find_mismatched_dates(
            source_fingerprints, compute_fingerprints(table.read())
        )
    ):
        raise ReconciliationError(
            f"{table.path} differs from its source on {len(mismatches)} dates"
        )


def compute_fingerprints(calls: DataFrame) -> dict[date | None, Fingerprint]:
    """Return a fingerprint for each call date."""
    checksum = F.bit_xor(F.xxhash64(*(F.xxhash64(name) for name in CALL_COLUMNS)))
    daily_stats = calls.groupBy(F.to_date("call_ts")).agg(F.count("*"), checksum)
    return {day: Fingerprint(*stats) for day, *stats in daily_stats.collect()}


def _find_mismatched_dates(source: Mapping, target: Mapping) -> list[date | None]:
    dates = (day for day in {*source, *target} if source.get(day) != target.get(day))
    return sorted(dates, key=lambda day: day or date.min)


def _batch_dates(
    dates: Sequence, fingerprints: Mapping, calls_per_commit: int
) -> Iterator[list]:
    batch, call_count = [], 0
    for day in dates:
        batch.append(day)
        call_count += fingerprints.get(day, Fingerprint()).calls
        if call_count >= calls_per_commit or day == dates[-1]:
            yield batch
            batch, call_count = [], 0


def compute_daily_control_totals(stored_calls: DataFrame) -> DataFrame:
    """Compute control totals for each date in the stored table."""
    return stored_calls.groupBy("call_date").agg(
        *named_exprs(
            calls="count(1)",
            answered="count_if(connected = 1)",
            clients="count(DISTINCT client_id)",
            min_call_id="min(call_id)",
            max_call_id="max(call_id)",
            total_secs="sum(coalesce(connected_secs, 0))",
        )
    )
