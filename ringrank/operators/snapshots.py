"""Point-in-time snapshots of the scored table and the changes between them.

Each snapshot is computed as of midnight at the start of its date and includes only the calls
before that time.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringrank.functions.clock import timestamp_ntz_lit
from ringrank.functions.columns import named_exprs
from ringrank.operators.metrics import PAIR_KEYS, days_since_last
from ringrank.operators.outcomes import filter_known_clients
from ringrank.operators.scoring import score_pairs
from ringrank.settings import SCORE_CLASSES, UNSCORED, Settings, start_of_day
from ringrank.sources.tables import create_small_df

SNAPSHOT_CLIENT_KEYS = ("snapshot_date", "client_id")

# Lower bound on class shares in the population stability index (PSI), to avoid log(0).
MIN_SHARE = 0.0001


def aggregate_history_as_of(as_of: datetime, settings: Settings) -> Column:
    """Aggregate a pair's calls before `as_of` into a struct of score inputs, or null if there are none."""
    call_ts = F.col("call_ts")
    is_before_cutoff = call_ts < timestamp_ntz_lit(as_of)
    weight = F.when(is_before_cutoff, F.col("code_rows"))
    is_recent = call_ts >= timestamp_ntz_lit(as_of - settings.window)
    recency_days = days_since_last(
        replace(settings, as_of=as_of), F.max(F.when(is_before_cutoff, call_ts))
    )
    score_inputs = F.struct(
        F.sum(weight).alias("attempts_phone"),
        F.sum(weight * F.col("is_answered").cast("int")).alias("answered_phone"),
        recency_days.alias("days_since_last_phone"),
        F.sum(weight * is_recent.cast("int")).alias("attempts_30d_phone"),
    )
    return F.when(recency_days.isNotNull(), score_inputs)


def build_pair_snapshots(
    outcomes_df: DataFrame, settings: Settings, dates: Sequence[date]
) -> DataFrame:
    """Compute each pair's score inputs as of each date in a single pass over the calls.

    All dates are aggregated into one array and then exploded, which avoids duplicating call rows.
    """
    snapshot_structs = [
        F.struct(
            F.lit(day).alias("snapshot_date"),
            aggregate_history_as_of(start_of_day(day), settings).alias("at"),
        )
        for day in sorted(set(dates))
    ]
    return (
        filter_known_clients(outcomes_df)
        .filter(F.col("call_ts") < timestamp_ntz_lit(start_of_day(max(dates))))
        .groupBy(*PAIR_KEYS)
        .agg(F.array(*snapshot_structs).alias("states"))
        .select(*PAIR_KEYS, F.inline("states"))
        .filter("at IS NOT NULL")
        .select("snapshot_date", *PAIR_KEYS, "at.*")
    )


def build_scored_snapshots(
    outcomes_df: DataFrame, settings: Settings, dates: Sequence[date]
) -> DataFrame:
    """Score the output of `build_pair_snapshots` separately for each date."""
    return score_pairs(
        build_pair_snapshots(outcomes_df, settings, dates),
        settings,
        SNAPSHOT_CLIENT_KEYS,
    )


def compute_class_drift(snapshots_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compare class shares between consecutive snapshots and compute the population stability index."""
    dates = sorted(set(dates))
    grid_df = create_small_df(
        snapshots_df.sparkSession,
        [(day, label) for day in dates for label in SCORE_CLASSES],
        "snapshot_date date, score_class string",
    )
    counts_df = snapshots_df.groupBy(*grid_df.columns).agg(
        *named_exprs(pairs="count(1)")
    )
    date_window = Window.partitionBy("snapshot_date")
    class_window = Window.partitionBy("score_class").orderBy("snapshot_date")
    share = F.coalesce(
        F.try_divide("pairs", F.sum("pairs").over(date_window)), F.lit(0.0)
    )
    current, previous = (
        F.greatest(name, F.lit(MIN_SHARE)) for name in ("class_share", "previous_share")
    )
    return (
        grid_df.join(counts_df, grid_df.columns, "left")
        .fillna({"pairs": 0})
        .withColumn("class_share", share)
        .withColumn("previous_share", F.lag("class_share").over(class_window))
        .filter("previous_share IS NOT NULL")
        .withColumn("psi_term", (current - previous) * F.ln(current / previous))
        .withColumn("psi", F.sum("psi_term").over(date_window))
    )


def count_class_transitions(
    snapshots_df: DataFrame, from_date: date, to_date: date
) -> DataFrame:
    """Count pairs by score class transition between two dates. `snapshots_df` must contain `is_best`."""
    if to_date <= from_date:
        raise ValueError(f"{to_date} must come after {from_date}")

    def get_state_at(day: date) -> Column:
        state = F.struct("score_class", "score_final", "is_best")
        return F.max(F.when(F.col("snapshot_date") == day, state))

    share = F.col("pairs") / F.sum("pairs").over(Window.partitionBy("from_class"))
    metric_exprs = {
        "became_best": "count_if(after.is_best AND before.is_best IS NOT TRUE)",
        "lost_best": "count_if(before.is_best AND NOT after.is_best)",
        "mean_score_before": "avg(before.score_final)",
        "mean_score_after": "avg(after.score_final)",
    }
    return (
        snapshots_df.groupBy(*PAIR_KEYS)
        .agg(
            get_state_at(from_date).alias("before"),
            get_state_at(to_date).alias("after"),
        )
        .groupBy(
            F.coalesce("before.score_class", F.lit(UNSCORED)).alias("from_class"),
            F.col("after.score_class").alias("to_class"),
        )
        .agg(*named_exprs(pairs="count(1)", **metric_exprs))
        .select(
            "from_class", "to_class", "pairs", share.alias("from_share"), *metric_exprs
        )
    )
