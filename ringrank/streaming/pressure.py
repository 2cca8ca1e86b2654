"""Streaming tables of clients and phone numbers that have reached call saturation."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringrank.functions.clock import epoch_day, interval_lit
from ringrank.functions.columns import sum_columns
from ringrank.operators.groups import GroupedRows
from ringrank.operators.metrics import CLIENT_KEYS, PAIR_KEYS
from ringrank.operators.outcomes import filter_known_clients
from ringrank.operators.tasks import repartition_by_keys
from ringrank.settings import Settings
from ringrank.sources.layout import Layout
from ringrank.sources.outputs import KeyedTable
from ringrank.streaming.history import KeyTimeRanges, open_event_history
from ringrank.streaming.live import StreamingTable, ChangeSet


def saturated_clients(
    calls: DataFrame, settings: Settings, folder: str
) -> StreamingTable:
    """Track the clients saturated on each past or future date, based on the preceding days' calls.

    A day's calls enter the rolling window on the next date and expire `window_days` later. Counts
    are constant between these changes, so only saturated intervals are exploded into dates.
    """

    def aggregate_daily(events: DataFrame) -> DataFrame:
        return events.groupBy(*CLIENT_KEYS, "event_ts").agg(
            *sum_columns("calls", "answered")
        )

    history = open_event_history(calls.sparkSession, folder, aggregate_daily)
    window_days = settings.window_days
    deltas_expr = f"""stack(2,
        date_add(to_date(event_ts), 1), calls, answered,
        date_add(to_date(event_ts), {window_days + 1}), -calls, -answered) AS (day, calls, answered)"""
    running_window = Window.partitionBy(*CLIENT_KEYS).orderBy("day")
    start_date = F.greatest("day", F.to_date("span_start") + 1)
    end_date = F.least(
        F.lead("day").over(running_window) - 1, F.to_date("span_end") + window_days
    )

    def compute_changes(
        events: DataFrame, batch_id: int, table: KeyedTable
    ) -> ChangeSet:
        history.append(events, batch_id)
        saturated_intervals = (
            repartition_by_keys(
                KeyTimeRanges(events, CLIENT_KEYS).events_in(history, settings.window),
                CLIENT_KEYS,
            )
            .selectExpr(*CLIENT_KEYS, "span_start", "span_end", deltas_expr)
            .select(
                *CLIENT_KEYS,
                F.sum("calls").over(running_window).alias("calls_30d"),
                F.sum("answered").over(running_window).alias("answered_30d"),
                start_date.alias("first"),
                end_date.alias("last"),
            )
            .filter(f"calls_30d >= {settings.saturation('client')} AND first <= last")
        )
        run_date_expr = "explode(sequence(first, last)) AS run_date"
        return ChangeSet(
            saturated_intervals.selectExpr(
                run_date_expr, *CLIENT_KEYS, "calls_30d", "answered_30d"
            )
        )

    events = filter_known_clients(calls).selectExpr(
        *CLIENT_KEYS,
        "CAST(to_date(call_ts) AS TIMESTAMP_NTZ) AS event_ts",
        "1L AS calls",
        "CAST(is_answered AS BIGINT) AS answered",
    )
    return StreamingTable(events, folder, ["run_date", *CLIENT_KEYS], compute_changes)


def track_saturation_alerts(
    calls: DataFrame, settings: Settings, folder: str
) -> StreamingTable:
    """Track the calls that bring a client-phone pair to exactly the saturation threshold.

    Calls are grouped into time buckets as long as the window. A call in the middle of a busy bucket
    is already past the threshold and cannot affect alerts in the next bucket. Only the first and
    last few calls per bucket are retained, so the history stays small even for a test phone line.
    """
    threshold = settings.saturation("phone")
    lookback = interval_lit(settings.window)
    bucket_window = Window.partitionBy(*PAIR_KEYS, "stretch")

    def trim_with_single_sort(events: DataFrame) -> DataFrame:
        ordered_window = bucket_window.orderBy("event_ts", "call_id")
        lag_col, lead_col = (
            offset_fn("stretch", threshold).over(ordered_window)
            for offset_fn in (F.lag, F.lead)
        )
        flagged = events.withColumn("is_outer", lag_col.isNull() | lead_col.isNull())
        return flagged.filter("is_outer").drop("is_outer").distinct()

    def trim_with_rank_limit(events: DataFrame) -> DataFrame:
        # Spark applies the rank limit before the shuffle, so a skewed pair cannot overload a task.
        earliest, latest = (
            events.withColumn(
                "place", F.row_number().over(bucket_window.orderBy(*sort_cols))
            )
            .filter(F.col("place") <= threshold)
            .drop("place")
            for sort_cols in (
                ["event_ts", "call_id"],
                [F.desc("event_ts"), F.desc("call_id")],
            )
        )
        return earliest.union(latest).distinct()

    def compact_events(events: DataFrame) -> DataFrame:
        bucket_id = F.floor(epoch_day("event_ts") / settings.window_days)
        row_count = events.count()
        pairs = GroupedRows.of(events.withColumn("stretch", bucket_id), PAIR_KEYS)
        trimmed = pairs.branch(
            lambda df: trim_with_single_sort(
                repartition_by_keys(df, PAIR_KEYS, row_count)
            ),
            trim_with_rank_limit,
        )
        return trimmed.rows().drop("stretch")

    history = open_event_history(calls.sparkSession, folder, compact_events)
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy("call_ts", "call_id")

    def compute_changes(
        events: DataFrame, batch_id: int, table: KeyedTable
    ) -> ChangeSet:
        history.append(events, batch_id)
        time_ranges = KeyTimeRanges(events, PAIR_KEYS)
        alerts = (
            repartition_by_keys(
                time_ranges.events_in(history, settings.window), PAIR_KEYS
            )
            .withColumnRenamed("event_ts", "call_ts")
            .withColumns(
                {
                    "window_start": F.col("call_ts") - lookback,
                    "oldest_call_ts": F.lag("call_ts", threshold - 1).over(pair_window),
                    "one_before": F.lag("call_ts", threshold).over(pair_window),
                    "answered": F.count_if("is_answered").over(
                        pair_window.rowsBetween(1 - threshold, 0)
                    ),
                }
            )
            .filter(
                "oldest_call_ts >= window_start AND (one_before >= window_start) IS NOT TRUE"
            )
            .filter("call_ts >= span_start")
            .select("call_id", *PAIR_KEYS, "call_ts", "oldest_call_ts", "answered")
        )
        if not table.exists():
            return ChangeSet(alerts)
        filter_affected = partial(
            time_ranges.near, after=settings.window, times=("call_ts", "call_ts")
        )
        return ChangeSet(
            alerts,
            table.read(
                time_ranges.parts(table, after=settings.window), filter_affected
            ),
        )

    events = filter_known_clients(calls).selectExpr(
        *PAIR_KEYS, "call_ts AS event_ts", "call_id", "is_answered"
    )
    layout = Layout.by(calls.sparkSession, "client_id", "call_ts")
    return StreamingTable(events, folder, ["call_id"], compute_changes, layout)
