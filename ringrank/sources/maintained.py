"""A consolidated call log, partitioned by call date and upserted from three sources.

Every stored call has a `version`: its source's priority and its sequence number in that source.
Corrections take precedence over the dialer's own log, which takes precedence over exports from
other sites. A lower version never replaces a higher one, so sources can be reloaded in any order.
Deleted calls remain as tombstones, with a null date and `is_deleted` set, so that older versions
can't restore them.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringrank.operators.lookups import lookup
from ringrank.sources.outputs import DatePartitionedTable
from ringrank.sources.schemas import CALL_COLUMNS
from ringrank.sources.scratch import materialize


def versions_from_exports(loaded: DataFrame) -> DataFrame:
    """Convert the output of `extracts.get_latest_versions` to versioned calls."""
    return _to_versioned_calls(loaded, rank=0, number="line_id", is_deleted="false")


def from_log(calls: DataFrame) -> DataFrame:
    """Version the dialer's own calls. They have no sequence number, so the latest load wins."""
    return _to_versioned_calls(calls, rank=1, number="0L", is_deleted="false")


def versions_from_feed(latest_changes: DataFrame) -> DataFrame:
    """Convert the output of `changes.get_latest_changes` to versioned calls."""
    return _to_versioned_calls(
        latest_changes, rank=2, number="last_change_id", is_deleted="is_deleted"
    )


def _to_versioned_calls(
    calls: DataFrame, rank: int, number: str, is_deleted: str
) -> DataFrame:
    return calls.selectExpr(
        *CALL_COLUMNS,
        f"struct({rank} AS source, {number} AS number) AS version",
        f"{is_deleted} AS is_deleted",
        "to_date(call_ts) AS call_date",
    )


def merge_call_versions(
    table: DatePartitionedTable, sources: Iterable[DataFrame], **metadata
) -> None:
    """Upsert versioned calls in one commit. `sources` must be in ascending priority order.

    Only date partitions with inserted, updated or removed calls are rewritten.
    """
    incoming = reduce(_upsert_calls, sources)
    if not table.exists():
        table.replace(incoming, **metadata)
        return
    content_hash = F.xxhash64(*map(F.xxhash64, CALL_COLUMNS))
    stored_state = F.struct(
        "version", "call_date", content_hash.alias("content")
    ).alias("stored")
    is_same_version_update = F.expr("version = stored.version") & (
        content_hash != F.col("stored.content")
    )
    joined = incoming.join(
        table.read().select("call_id", stored_state), "call_id", "left"
    )
    upserts = materialize(
        joined.filter(
            F.expr("nvl(version > stored.version, true)") | is_same_version_update
        )
    )
    affected_dates = upserts.selectExpr(
        "stack(2, call_date, nvl2(stored, stored.call_date, call_date))"
    )
    dates = [day for (day,) in affected_dates.distinct().collect()]
    table.replace(
        _upsert_calls(table.read(dates), upserts.drop("stored")), dates, **metadata
    )


def _upsert_calls(lower: DataFrame, higher: DataFrame) -> DataFrame:
    return lookup(lower, higher.select("call_id"), ["call_id"], "anti").unionByName(
        higher
    )
