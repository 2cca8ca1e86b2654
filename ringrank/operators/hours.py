"""Time-of-day analysis of client answer rates and agent load."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringrank.functions.bands import classify_client_profile
from ringrank.functions.clock import timestamp_ntz_lit
from ringrank.functions.columns import named_exprs, sum_columns
from ringrank.operators.groups import GroupedRows
from ringrank.operators.metrics import TOTALS
from ringrank.operators.outcomes import FUNNEL_COUNTS, filter_known_clients
from ringrank.settings import MIN_STABLE_ATTEMPTS, Period

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND


def best_hours(calls: DataFrame) -> DataFrame:
    """Return the hour with the highest answer rate for each client that answered at least once."""
    best_hour_sql = """max_by(
        struct(best_hour, calls, answered), struct(answered / calls, calls, -best_hour))"""
    return (
        filter_known_clients(calls)
        .groupBy("client_id", F.hour("call_ts").alias("best_hour"))
        .agg(*named_exprs(calls="count(1)", answered="count_if(is_answered)"))
        .groupBy("client_id")
        .agg(
            *named_exprs(best=best_hour_sql, overall_rate="sum(answered) / sum(calls)")
        )
        .filter("overall_rate > 0")
        .selectExpr(
            "client_id",
            "best.*",
            "best.answered / best.calls AS answer_rate",
            "overall_rate",
            f"best.calls < {MIN_STABLE_ATTEMPTS} AS unstable",
        )
    )


def weekly_pattern(outcomes: DataFrame) -> DataFrame:
    """Compute answer rates per client profile, weekday and hour.

    Calls are pre-aggregated by hour of the week, so no window partition exceeds 168 rows.
    """
    time_keys = ["weekday", "call_hour"]
    client_window = Window.partitionBy("client_id")
    profile_window = Window.partitionBy("profile")
    client_rate = F.sum("answered_phone").over(client_window) / F.sum(
        "attempts_phone"
    ).over(client_window)
    profile_rate = F.sum("answered").over(profile_window) / F.sum("calls").over(
        profile_window
    )
    return (
        filter_known_clients(outcomes)
        .selectExpr(
            "*",
            "weekday(to_date(call_ts)) + 1 AS weekday",
            "hour(call_ts) AS call_hour",
        )
        .groupBy("client_id", *time_keys)
        .agg(*named_exprs(**FUNNEL_COUNTS, **TOTALS))
        .withColumn("answer_rate_client", client_rate)
        .groupBy(classify_client_profile().alias("profile"), *time_keys)
        .agg(*sum_columns(*FUNNEL_COUNTS))
        .withColumn("answer_rate", F.expr("answered / calls"))
        .withColumn("lift", F.try_divide("answer_rate", profile_rate))
    )


def hourly_seat_load(calls: DataFrame, period: Period) -> DataFrame:
    """Compute conversations, talk time and peak occupied seats for each hour of `period`.

    Uses a sweep line: each conversation emits a start event (+1) and an end event (-1), however
    many hours it spans. A running sum over the events gives the occupied seats after each instant,
    and a zero-change event at the start of each hour carries that count into the hour.
    """
    hours = (period.end - period.start) // timedelta(hours=1)
    period_micros = hours * _MICROS_PER_HOUR
    elapsed_secs = (F.col("call_ts") - timestamp_ntz_lit(period.start)).cast(
        "decimal(19, 6)"
    )
    events = (
        calls.filter("connected = 1 AND connected_secs > 0")
        .filter(F.col("call_ts") < timestamp_ntz_lit(period.end))
        .withColumn("begins", (elapsed_secs * _MICROS_PER_SECOND).cast("long"))
        .selectExpr(
            "begins", f"begins + connected_secs * {_MICROS_PER_SECOND}L AS ends"
        )
        .filter("ends > 0")
        .selectExpr("stack(2, greatest(begins, 0), 1, ends, -1) AS (instant, change)")
        .filter(F.col("instant") < period_micros)
        .union(
            calls.sparkSession.range(0, period_micros, _MICROS_PER_HOUR).selectExpr(
                "id", "0"
            )
        )
        .groupBy("instant")
        .agg(*named_exprs(change="sum(change)", begun="count_if(change = 1)"))
    )
    occupancy = (
        GroupedRows.whole(events)
        .ordered_by("instant")
        .with_running(seats=(F.sum, "change"))
        .rows()
    )
    seat_micros = f"CAST(if(offset = 0, seats, change) AS DECIMAL(18)) * ({_MICROS_PER_HOUR} - offset)"
    return (
        occupancy.selectExpr(
            "*",
            f"instant DIV {_MICROS_PER_HOUR} AS hour",
            f"instant % {_MICROS_PER_HOUR} AS offset",
        )
        .groupBy(
            (
                timestamp_ntz_lit(period.start) + F.expr("make_dt_interval(0, hour)")
            ).alias("hour_start")
        )
        .agg(
            *named_exprs(
                conversations="sum(if(offset = 0, seats, begun))",
                busy_secs=f"CAST(sum({seat_micros}) AS DOUBLE) / {_MICROS_PER_SECOND}",
                peak_seats="max(seats)",
            )
        )
        .filter("conversations > 0")
    )
