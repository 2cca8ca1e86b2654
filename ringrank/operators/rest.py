"""Score recovery forecasts, assuming no further calls.

Without new calls, a score changes only when a layer's days since last call reach a recency limit
or one of its calls leaves the fatigue window. Only those breakpoints are evaluated for each pair.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringrank.functions.clock import timestamp_ntz_lit
from ringrank.functions.columns import named_exprs, sum_columns
from ringrank.operators.lookups import salted_join
from ringrank.operators.metrics import CLIENT_KEYS, PAIR_KEYS, TOTALS, days_since_last
from ringrank.operators.outcomes import filter_known_clients
from ringrank.operators.scoring import with_client_scores, with_layer_score
from ringrank.settings import LAYERS, Settings
from ringrank.sources.scratch import materialize


def forecast_recovery_dates(
    outcomes: DataFrame, settings: Settings, cutoff: float
) -> DataFrame:
    """Return pairs below `cutoff` with current and fully recovered scores and a recovery date."""
    # A call's `expiry` is the number of days until it no longer counts as recent.
    window_offset = F.col("call_ts") - timestamp_ntz_lit(
        settings.as_of - settings.window
    )
    expiry = F.when(F.col("is_recent"), F.extract(F.lit("DAY"), window_offset) + 1)
    totals = {
        name: TOTALS[name]
        for name in ("attempts_phone", "answered_phone", "last_call_ts")
    }
    daily_pairs = (
        filter_known_clients(outcomes)
        .groupBy(*PAIR_KEYS, expiry.alias("expiry"))
        .agg(*named_exprs(**totals))
    )
    daily_pairs = materialize(daily_pairs)
    daily_clients = daily_pairs.groupBy(*CLIENT_KEYS, "expiry").agg(
        *sum_columns("attempts_phone", "answered_phone"),
        *named_exprs(last_call_ts="max(last_call_ts)"),
    )
    pair_states = _aggregate_layer_state(daily_pairs, PAIR_KEYS, "phone", settings)
    client_states = _aggregate_layer_state(
        daily_clients, CLIENT_KEYS, "client", settings
    )
    states = salted_join(
        pair_states, client_states, CLIENT_KEYS, spread_by=["phone"], like=daily_pairs
    )
    # Cap the offset so a bad timestamp can't yield a date past year 9999, which few readers support.
    days_ahead = F.least("ahead", F.lit((date.max - settings.run_date).days))
    days_to_recovery = F.min(F.when(F.col("score_final") >= cutoff, days_ahead))
    return (
        _score_at_breakpoints(states, settings)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.min_by("score_final", "ahead").alias("score_final"),
            F.max_by("score_final", "ahead").alias("rested_score"),
            F.date_add(F.lit(settings.run_date), days_to_recovery).alias(
                "recovery_date"
            ),
        )
        .filter(F.col("score_final") < cutoff)
        .withColumn(
            "exclusion", F.expr("if(recovery_date IS NULL, 'permanent', 'temporary')")
        )
    )


def _aggregate_layer_state(
    daily_totals: DataFrame, keys: Sequence[str], layer: str, settings: Settings
) -> DataFrame:
    """Aggregate a layer's totals and collect its most recent daily attempt counts.

    Older days can be omitted because fatigue stays saturated until the retained days start to expire.
    """
    recent_day = F.expr(
        "if(expiry IS NULL, NULL, struct(expiry, attempts_phone AS attempts))"
    )
    latest_first = F.sort_array(F.collect_list(recent_day), asc=False)
    return daily_totals.groupBy(*keys).agg(
        F.sum("attempts_phone").alias(f"attempts_{layer}"),
        F.sum("answered_phone").alias(f"answered_{layer}"),
        days_since_last(settings, F.max("last_call_ts")).alias(f"rest_{layer}"),
        F.slice(latest_first, 1, settings.saturation(layer)).alias(f"recent_{layer}"),
    )


def _score_at_breakpoints(states: DataFrame, settings: Settings) -> DataFrame:
    """Score each pair on the run date and at each breakpoint; `ahead` is the offset in days."""
    breakpoints, input_exprs = ["array(0)"], {}
    for layer in LAYERS:
        recency_offsets = (
            f"greatest({limit} - rest_{layer}, 0)" for limit in settings.recency_limits
        )
        breakpoints += [
            f"array({', '.join(recency_offsets)})",
            f"recent_{layer}.expiry",
        ]
        input_exprs[f"days_since_last_{layer}"] = f"rest_{layer} + ahead"
        input_exprs[
            f"attempts_30d_{layer}"
        ] = f"""aggregate(
            recent_{layer}, 0L, (total, day) -> total + if(day.expiry > ahead, day.attempts, 0))"""
    exploded = states.selectExpr(
        "*", f"explode(array_distinct(concat({', '.join(breakpoints)}))) AS ahead"
    )
    projected = exploded.select("*", *named_exprs(**input_exprs))
    return with_client_scores(with_layer_score(projected, "phone", settings), settings)
