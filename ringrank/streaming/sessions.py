"""Streaming table of dial sessions, which group a client's redials and fallback calls."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringrank.functions.clock import interval_lit
from ringrank.functions.columns import named_exprs, sum_columns
from ringrank.operators.groups import GroupedRows
from ringrank.operators.metrics import CLIENT_KEYS, PAIR_KEYS
from ringrank.operators.outcomes import filter_known_clients
from ringrank.sources.layout import Layout
from ringrank.sources.outputs import KeyedTable
from ringrank.sources.scratch import materialize
from ringrank.streaming.history import KeyTimeRanges, open_event_history
from ringrank.streaming.live import StreamingTable, ChangeSet

SESSION_KEYS = (*CLIENT_KEYS, "session_start")


def track_dial_sessions(
    calls: DataFrame, gap: timedelta, folder: str
) -> StreamingTable:
    """Track each client's sessions, in which consecutive calls are at most `gap` apart.

    Each micro-batch removes the stored sessions its calls could belong to and recomputes that
    time range for the client. This lets a late-arriving call extend a session or merge two.
    """

    def aggregate_by_timestamp(events: DataFrame) -> DataFrame:
        return events.groupBy(*PAIR_KEYS, "event_ts").agg(
            *sum_columns("calls", "answered")
        )

    history = open_event_history(calls.sparkSession, folder, aggregate_by_timestamp)
    boundary_cols = ("session_start", "session_end")

    def compute_changes(
        events: DataFrame, batch_id: int, table: KeyedTable
    ) -> ChangeSet:
        history.append(events, batch_id)
        time_ranges, affected_sessions = KeyTimeRanges(events, CLIENT_KEYS), None
        if table.exists():
            partitions = time_ranges.parts(table, gap, after=None)
            affected_sessions = materialize(
                table.read(
                    partitions, lambda df: time_ranges.near(df, gap, gap, boundary_cols)
                )
            )
            boundaries = affected_sessions.select(
                *CLIENT_KEYS, F.explode(F.array(*boundary_cols))
            )
            time_ranges = KeyTimeRanges(
                events.select(*CLIENT_KEYS, "event_ts").union(boundaries), CLIENT_KEYS
            )
        affected_events = time_ranges.events_in(history).select(*events.columns)
        return ChangeSet(sessionize(affected_events, gap), affected_sessions)

    events = filter_known_clients(calls).selectExpr(
        *PAIR_KEYS,
        "call_ts AS event_ts",
        "1L AS calls",
        "CAST(is_answered AS BIGINT) AS answered",
    )
    layout = Layout.by(calls.sparkSession, "client_id", "session_end")
    return StreamingTable(events, folder, SESSION_KEYS, compute_changes, layout)


def sessionize(events: DataFrame, gap: timedelta) -> DataFrame:
    """Build sessions from `calls` and `answered` counts per client-phone pair and `event_ts`."""
    is_same_session = F.col("event_ts") <= F.col("previous_ts") + interval_lit(gap)
    new_session_start = F.when(is_same_session, None).otherwise(F.col("event_ts"))

    def aggregate_sessions(df: DataFrame) -> DataFrame:
        return df.groupBy(*SESSION_KEYS).agg(
            *named_exprs(session_end="max(event_ts)"),
            *sum_columns("calls", "answered"),
            *named_exprs(phones="count(DISTINCT phone)"),
        )

    return (
        GroupedRows.of(
            materialize(events.withColumn("serial", F.monotonically_increasing_id())),
            CLIENT_KEYS,
        )
        .ordered_by("event_ts", "serial")
        .with_preceding(previous_ts=(F.max, "event_ts"))
        .with_running(session_start=(F.max, new_session_start))
        .map(aggregate_sessions)
        .rows()
    )
