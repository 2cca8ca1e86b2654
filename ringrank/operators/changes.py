"""CDC feed of call inserts, updates and deletes, which may be duplicated or out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringrank.functions.joins import join_null_safe
from ringrank.functions.phones import trim_phone
from ringrank.operators.lookups import BloomFilter, anti_join_ids
from ringrank.operators.metrics import (
    PAIR_KEYS,
    PHONE_METRICS,
    days_since_last,
    pair_metrics,
)
from ringrank.operators.outcomes import filter_known_clients
from ringrank.settings import Settings
from ringrank.sources.schemas import CALL_COLUMNS
from ringrank.sources.scratch import materialize


def filter_valid_changes(feed: DataFrame) -> DataFrame:
    """Keep known change types and add `is_deleted`. Deletes null all call columns but `call_id`."""
    return feed.filter("change_kind IN ('insert', 'update', 'delete')").selectExpr(
        "call_id",
        *(
            f"if(change_kind = 'delete', NULL, {name}) AS {name}"
            for name in CALL_COLUMNS[1:]
        ),
        "change_id",
        "change_kind = 'delete' AS is_deleted",
    )


def get_latest_changes(changes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each call's latest state by `change_id`, plus `extra_aggs`. Supports streaming."""
    state = F.struct(
        *CALL_COLUMNS[1:], F.col("change_id").alias("last_change_id"), "is_deleted"
    )
    calls = changes.groupBy("call_id").agg(
        F.max_by(state, "change_id").alias("last"), *extra_aggs
    )
    return calls.select("call_id", "last.*", *calls.columns[2:])


def filter_newer_than_stored(
    incoming: DataFrame, stored: DataFrame, version_col: str
) -> DataFrame:
    """Drop rows whose call is already stored with an equal or higher `version_col`."""
    versions = stored.filter(f"{version_col} IS NOT NULL").selectExpr(
        "call_id", f"{version_col} AS stored"
    )
    newer = incoming.join(versions, "call_id", "left").filter(
        f"stored IS NULL OR {version_col} > stored"
    )
    return newer.select(*incoming.columns)


def merge_call_changes(calls: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from `filter_valid_changes` to `calls`."""
    latest = materialize(get_latest_changes(changes))
    unchanged = anti_join_ids(calls, latest, "call_id")
    return unchanged.unionByName(latest.filter("NOT is_deleted").select(*CALL_COLUMNS))


def select_pair_hashes(calls: DataFrame) -> DataFrame:
    """Select each call's ID and pair hash. A collision only causes a redundant recomputation."""
    return filter_known_clients(calls).select("call_id", _pair_hash().alias("owner"))


def _pair_hash() -> Column:
    return F.xxhash64("client_id", trim_phone("phone"))


def find_affected_pair_hashes(
    pair_hashes: DataFrame, changed_ids: DataFrame
) -> DataFrame:
    """Return the pair hashes of every version of the changed calls. May include false positives."""
    min_id, max_id = changed_ids.agg(F.min("call_id"), F.max("call_id")).first()
    candidates = pair_hashes.filter(F.col("call_id").between(min_id, max_id))
    changed = (
        BloomFilter(changed_ids, "call_id")
        .flag(candidates, "is_changed")
        .filter("is_changed")
    )
    return materialize(changed.select("owner").distinct())


def recompute_affected_metrics(
    stored: DataFrame,
    outcomes: DataFrame,
    affected_hashes: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Incrementally update the stored `pair_metrics`, assuming only `affected_hashes` changed.

    A single pass aggregates the affected pairs' calls and all calls in the fatigue window. Other
    pairs keep their lifetime totals and only refresh their time-dependent metrics. A `BloomFilter`
    selects the pairs without shuffling calls; false positives recompute to the same values.
    """
    bloom_filter = BloomFilter(affected_hashes, "owner")

    def flag_affected(df: DataFrame) -> DataFrame:
        return bloom_filter.flag(df.withColumn("owner", _pair_hash()), "is_touched")

    relevant_calls = flag_affected(filter_known_clients(outcomes)).filter(
        "is_touched OR is_recent"
    )
    recomputed = materialize(pair_metrics(relevant_calls, settings))
    window_cols = ["attempts_30d_phone", "answered_30d_phone"]
    unaffected = flag_affected(stored).filter("NOT is_touched").drop(*window_cols)
    refreshed = (
        join_null_safe(
            unaffected, recomputed.select(*PAIR_KEYS, *window_cols), PAIR_KEYS, "left"
        )
        .fillna(0, window_cols)
        .withColumn("days_since_last_phone", days_since_last(settings))
        .select(*PAIR_KEYS, *PHONE_METRICS)
    )
    return refreshed.union(
        flag_affected(recomputed).filter("is_touched").select(*refreshed.columns)
    )
