"""A streaming table of messages and their follow-up calls."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringrank.functions.clock import interval_lit, timestamp_ntz_lit
from ringrank.functions.columns import named_exprs, sum_columns
from ringrank.functions.phones import trim_phone
from ringrank.operators.groups import GroupedRows
from ringrank.operators.metrics import PAIR_KEYS
from ringrank.settings import Settings
from ringrank.sources.outputs import KeyedTable
from ringrank.sources.scratch import materialize
from ringrank.streaming.history import KeyTimeRanges, open_event_history
from ringrank.streaming.live import StreamingTable, ChangeSet


def track_message_followups(
    messages: DataFrame,
    calls: DataFrame,
    settings: Settings,
    window: timedelta,
    job_dir: str,
) -> StreamingTable:
    """Track calls to each message's client-phone pair within `window` after it was sent.

    Both streams are appended to one event history, so arrival order doesn't matter.
    """

    def aggregate_by_timestamp(events: DataFrame) -> DataFrame:
        return events.groupBy(*PAIR_KEYS, "event_ts", "message_id").agg(
            *sum_columns("calls", "answered")
        )

    history = open_event_history(calls.sparkSession, job_dir, aggregate_by_timestamp)

    def compute_changes(
        events: DataFrame, batch_id: int, table: KeyedTable
    ) -> ChangeSet:
        history.append(events, batch_id)
        events_in_range = KeyTimeRanges(events, PAIR_KEYS).events_in(history, window)
        affected = events_in_range.filter("message_id IS NULL OR event_ts <= span_end")
        return ChangeSet(count_followups(affected.select(*events.columns), window))

    message_events = messages.withColumn("phone", trim_phone("phone")).selectExpr(
        *PAIR_KEYS, "sent_ts AS event_ts", "message_id", "0L AS calls", "0L AS answered"
    )
    call_events = calls.selectExpr(
        *PAIR_KEYS, "call_ts", "NULL", "1L", "CAST(is_answered AS BIGINT)"
    )
    events = message_events.union(call_events).dropna(subset=list(PAIR_KEYS))
    events = events.filter(F.col("event_ts") >= timestamp_ntz_lit(settings.since))
    return StreamingTable(events, job_dir, ["message_id"], compute_changes)


def count_followups(events: DataFrame, window: timedelta) -> DataFrame:
    """Count each message's follow-up calls without a range join between messages and calls.

    Running call counts are computed per pair in descending time order. A message's follow-up count
    is the difference between the running counts at its send time and at the end of its window.
    """
    window_end = F.col("event_ts") + interval_lit(window)
    times = F.when(F.col("message_id").isNull(), F.array("event_ts"))
    timeline = events.withColumn(
        "time", F.explode(times.otherwise(F.array("event_ts", window_end)))
    )
    return (
        GroupedRows.of(materialize(timeline), PAIR_KEYS)
        .ordered_by(F.desc("time"), F.asc_nulls_last("message_id"))
        .with_running(
            later_calls=(F.sum, "calls"),
            later_answers=(F.sum, "answered"),
            next_answer=(F.min, F.expr("if(answered > 0, time, NULL)")),
        )
        .map(_aggregate_per_message)
        .rows()
        .withColumn(
            "first_answer_ts", F.expr("if(answered > 0, first_answer_ts, NULL)")
        )
    )


def _aggregate_per_message(readings: DataFrame) -> DataFrame:
    return (
        readings.filter("message_id IS NOT NULL")
        .groupBy("message_id", *PAIR_KEYS, F.col("event_ts").alias("sent_ts"))
        .agg(
            *named_exprs(
                calls="max(later_calls) - min(later_calls)",
                answered="max(later_answers) - min(later_answers)",
                first_answer_ts="min(next_answer)",
            )
        )
    )
