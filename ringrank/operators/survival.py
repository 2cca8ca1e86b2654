"""Kaplan-Meier (1958) survival analysis of the number of attempts to first right-party contact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringrank.functions.columns import named_exprs
from ringrank.operators.groups import GroupedRows, get_shuffle_partitions
from ringrank.operators.metrics import PAIR_KEYS
from ringrank.operators.outcomes import filter_known_clients
from ringrank.sources.scratch import materialize

# Maximum number of attempt rows generated by exploding a single row.
RUN_LENGTH = 100_000


def compute_first_contact_hazard(outcomes_df: DataFrame) -> DataFrame:
    """Compute the pairs at risk, first contacts, hazard and survival rate for each attempt number."""
    exits_df = _count_exits_by_attempt(outcomes_df)
    # The log is undefined when all pairs at risk are reached, but that can only be the last attempt.
    log_survival = F.expr("ln(1 - first_contacts / at_risk)")
    steps_df = (
        GroupedRows.whole(exits_df)
        .ordered_by("last_attempt")
        .with_totals(all_pairs=(F.sum, "pairs"))
        .with_preceding(gone=(F.sum, "pairs"), previous=(F.max, "last_attempt"))
        .map(
            lambda df: df.withColumn("at_risk", F.expr("all_pairs - coalesce(gone, 0)"))
        )
        .with_preceding(log_unreached=(F.sum, log_survival))
        .rows()
        .fillna({"previous": 0, "log_unreached": 0.0})
    )
    # Survival is constant between exits. A test phone number can make that gap very large, so split
    # it into chunks and repartition them before exploding to one row per attempt.
    chunks_expr = f"explode(sequence(previous + 1, last_attempt, {RUN_LENGTH})) AS run"
    attempts_expr = f"explode(sequence(run, least(run + {RUN_LENGTH - 1}, last_attempt))) AS attempt_no"
    return (
        steps_df.selectExpr("*", chunks_expr)
        .repartition(get_shuffle_partitions(steps_df), "run")
        .selectExpr("*", attempts_expr)
        .withColumn(
            "first_contacts", F.expr("if(attempt_no = last_attempt, first_contacts, 0)")
        )
        .selectExpr(
            *("attempt_no", "at_risk", "first_contacts"),
            "first_contacts / at_risk AS hazard",
            "exp(log_unreached) * (1 - first_contacts / at_risk) AS unreached_share",
        )
    )


def _count_exits_by_attempt(outcomes_df: DataFrame) -> DataFrame:
    """Count pairs by exit attempt: the first right-party contact, or the last attempt if censored."""
    calls_df = filter_known_clients(outcomes_df).select(
        *PAIR_KEYS, "call_ts", "call_id", "is_rpc"
    )
    contact_key = F.expr("if(is_rpc, struct(call_ts, call_id), NULL)")
    return (
        GroupedRows.of(calls_df, PAIR_KEYS)
        .branch(ordinary=lambda df: df, crowded=materialize)
        .with_totals(first_contact=(F.min, contact_key))
        .map(
            lambda df: df.groupBy(*PAIR_KEYS).agg(
                *named_exprs(
                    last_attempt="count_if((struct(call_ts, call_id) > first_contact) IS NOT TRUE)",
                    is_reached="any(is_rpc)",
                )
            )
        )
        .rows()
        .groupBy("last_attempt")
        .agg(*named_exprs(pairs="count(1)", first_contacts="count_if(is_reached)"))
    )
