"""Controlled trials (A/B tests) of score-based dialing: arm assignment and comparison."""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ringrank.functions.clock import is_in_period
from ringrank.functions.columns import named_exprs
from ringrank.operators.outcomes import FUNNEL_COUNTS, filter_known_clients
from ringrank.settings import Period
from ringrank.sources.tables import create_small_df

# Per-client metrics compared between arms. The hit rate is null for clients with no calls.
METRICS = {
    "attempts": "CAST(calls AS DOUBLE)",
    "rpc": "CAST(rpc AS DOUBLE)",
    "reached": "CAST(rpc > 0 AS DOUBLE)",
    "hit_rate": "try_divide(answered, calls)",
}

_EMPTY_ARM_STATS = Row(n=0, mean=None, variance=None)


def assign_arm(trial_name: str, control_share: float) -> Column:
    """Assign each client to an arm deterministically by hashing its ID and the trial name."""
    if not 0 <= control_share <= 1:
        raise ValueError(f"control_share must lie from 0 to 1, got {control_share}")
    num_buckets = 1_000_000
    bucket = F.pmod(
        F.xxhash64(F.xxhash64(F.lit(trial_name), "client_id"), F.lit(trial_name)),
        F.lit(num_buckets),
    )
    return F.when(bucket < control_share * num_buckets, "control").otherwise(
        "treatment"
    )


def compare_arms(
    outcomes_df: DataFrame, enrollment_df: DataFrame, period: Period
) -> DataFrame:
    """Compute each metric's mean per arm and Welch's z-score for the difference.

    Clients enrolled in both arms are excluded.
    """
    arms_df = (
        enrollment_df.filter(
            "client_id IS NOT NULL AND arm IN ('control', 'treatment')"
        )
        .groupBy("client_id")
        .agg(
            *named_exprs(
                is_treated="any(arm = 'treatment')", is_control="any(arm = 'control')"
            )
        )
        .filter("is_treated <> is_control")
    )
    call_counts_df = (
        filter_known_clients(outcomes_df)
        .filter(is_in_period("call_ts", period))
        .groupBy("client_id")
        .agg(*named_exprs(**FUNNEL_COUNTS))
    )
    # Floating-point error from merging partial aggregates can give identical values a nonzero variance.
    variance_expr = "if(min(value) = max(value), 0, var_samp(value))"
    stats_df = (
        arms_df.join(call_counts_df, "client_id", "left")
        .fillna(0)
        .select("is_treated", *named_exprs(**METRICS))
        .unpivot("is_treated", list(METRICS), "metric", "value")
        .groupBy("metric", "is_treated")
        .agg(*named_exprs(n="count(value)", mean="avg(value)", variance=variance_expr))
    )
    stats_by_arm = {(row.metric, row.is_treated): row for row in stats_df.collect()}
    rows = []
    for metric in METRICS:
        control, treatment = (
            stats_by_arm.get((metric, arm), _EMPTY_ARM_STATS) for arm in (False, True)
        )
        means = (control.mean, treatment.mean)
        rows.append(
            (metric, control.n, treatment.n, *means, _z_score(control, treatment))
        )
    return create_small_df(
        outcomes_df.sparkSession,
        rows,
        """metric string, n_control bigint, n_treatment bigint,
           mean_control double, mean_treatment double, z_score double""",
    )


def _z_score(control: Row, treatment: Row) -> float | None:
    if min(control.n, treatment.n) < 2 or control.variance == treatment.variance == 0:
        return None
    standard_error = math.sqrt(
        treatment.variance / treatment.n + control.variance / control.n
    )
    return (treatment.mean - control.mean) / standard_error
