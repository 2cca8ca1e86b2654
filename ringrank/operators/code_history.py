"""Point-in-time right-party contacts (RPC), using the configuration in effect at each call."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringrank.functions.columns import named_exprs
from ringrank.operators.groups import GroupedRows
from ringrank.operators.metrics import PAIR_KEYS
from ringrank.operators.outcomes import filter_known_clients
from ringrank.settings import Settings

# Maximum edits for the broadcast range join, where each call scans all edits for its code.
MAX_BROADCAST_EDITS = 2_000


def compare_current_and_historical_rpc(
    outcomes: DataFrame, config_history: DataFrame, settings: Settings
) -> DataFrame:
    """Count each pair's answered calls that are RPCs under current and point-in-time codes."""
    edits = (
        config_history.filter(F.col("field_id") == settings.right_party_field)
        .filter(
            "record_id IS NOT NULL AND changed_ts IS NOT NULL AND is_active IN (0, 1)"
        )
        .select("record_id", "changed_ts", "edit_id", "is_active")
    )
    answered = filter_known_clients(outcomes).filter("is_answered")
    answered = answered.select(
        *PAIR_KEYS, "call_id", "call_ts", "process_type_id", "is_rpc"
    )
    can_broadcast = (
        len(edits.select("edit_id").take(MAX_BROADCAST_EDITS + 1))
        <= MAX_BROADCAST_EDITS
    )
    classified = (
        _with_rpc_by_range_join(answered, edits)
        if can_broadcast
        else _with_rpc_by_forward_fill(answered, edits)
    )
    return classified.groupBy(*PAIR_KEYS).agg(
        *named_exprs(
            answered="count(1)",
            rpc_now="count_if(is_rpc)",
            rpc_then="count_if(was_rpc)",
            disputed="count_if(is_rpc <> was_rpc)",
            rpc_rate_then="count_if(was_rpc) / count(1)",
        )
    )


def _with_rpc_by_range_join(calls: DataFrame, edits: DataFrame) -> DataFrame:
    """Add `was_rpc` using a broadcast range join against each code's active intervals."""
    edit_window = Window.partitionBy("record_id").orderBy("changed_ts", "edit_id")
    active_intervals = edits.withColumn(
        "until", F.lead("changed_ts").over(edit_window)
    ).filter("is_active = 1")
    join_condition = F.expr(
        "process_type_id = record_id AND call_ts >= changed_ts AND (call_ts < until) IS NOT FALSE"
    )
    joined = calls.join(F.broadcast(active_intervals), join_condition, "left")
    return joined.withColumn("was_rpc", F.expr("record_id IS NOT NULL"))


def _with_rpc_by_forward_fill(calls: DataFrame, edits: DataFrame) -> DataFrame:
    """Add `was_rpc` by unioning each code's edits and calls and forward-filling the latest edit."""
    edit_events = edits.selectExpr(
        "record_id AS process_type_id",
        "changed_ts AS call_ts",
        "struct(changed_ts, edit_id, is_active) AS edit",
    )
    timeline = calls.unionByName(edit_events, allowMissingColumns=True)
    return (
        GroupedRows.of(timeline, ["process_type_id"])
        .ordered_by("call_ts", F.asc_nulls_first("call_id"), "edit")
        .with_running(in_force=(F.max, "edit"))
        .rows()
        .filter("edit IS NULL")
        .withColumn("was_rpc", F.expr("in_force.is_active <=> 1"))
    )
