"""Data quality checks on the scoring inputs and outputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringrank.functions.clock import timestamp_ntz_lit
from ringrank.functions.columns import named_exprs, sum_columns
from ringrank.functions.phones import trim_phone, is_well_formed
from ringrank.operators.metrics import CLIENT_KEYS, PAIR_KEYS
from ringrank.operators.outcomes import filter_known_clients, with_rpc_code_matches
from ringrank.settings import Settings
from ringrank.sources.tables import create_small_df

# Row-level constraints on the scored table.
_ROW_CHECKS = {
    "count_order": """attempts_phone >= answered_phone AND answered_phone >= rpc_phone
        AND attempts_client >= answered_client AND answered_client >= rpc_client""",
    "rate_range": """answer_rate_phone BETWEEN 0 AND 1 AND rpc_rate_phone BETWEEN 0 AND 1
        AND answer_rate_client BETWEEN 0 AND 1""",
    # Fitted weights sum to 1 only within floating-point error, so a perfect score can exceed 100.
    "score_range": "score_final BETWEEN 0 AND 100 + 1e-9",
    "rank_range": "phone_rank BETWEEN 1 AND phones_client",
    "phone_days": "days_since_last_phone >= 0",
    "client_days": "days_since_last_client >= 0",
    "has_campaign": "distinct_campaigns >= 1",
    "has_mailing": "distinct_mailings >= 1",
}

# Violations of these checks indicate a scoring bug; the other checks only indicate dirty input.
BLOCKING_CHECKS = (
    "unique_pair",
    "count_order",
    "rate_range",
    "score_range",
    "rank_range",
    "one_best",
)


class InvariantError(RuntimeError):
    """Raised when the scored table violates an invariant and must not be used."""


def count_violations(scored: DataFrame) -> DataFrame:
    """Return one row per check with its count of violating rows. A null result is a violation."""
    violation_aggs = {
        name: f"count_if(({rule}) IS NOT TRUE)" for name, rule in _ROW_CHECKS.items()
    }
    check_names = ["unique_pair", "one_best", *_ROW_CHECKS]
    totals = (
        scored.groupBy(*PAIR_KEYS)
        .agg(
            *named_exprs(
                size="count(1)", best="count_if(is_best_phone = 1)", **violation_aggs
            )
        )
        .withColumn("unique_pair", F.expr("if(size > 1, size, 0)"))
        .groupBy(*CLIENT_KEYS)
        .agg(*sum_columns("size", "best", "unique_pair", *_ROW_CHECKS))
        .withColumn("one_best", F.expr("if(best <> 1, size, 0)"))
        .agg(*sum_columns("size", *check_names))
        .fillna(0)
        .first()
    )
    return create_small_df(
        scored.sparkSession,
        [
            (name, name in BLOCKING_CHECKS, totals["size"], totals[name])
            for name in check_names
        ],
        "check_name string, blocking boolean, rows_checked bigint, violations bigint",
    )


def enforce_invariants(scored: DataFrame) -> DataFrame:
    """Return the `count_violations` report, or raise InvariantError if a blocking check fails."""
    report = count_violations(scored)
    failed_checks = report.filter("blocking AND violations > 0").collect()
    if failed_checks:
        details = ", ".join(
            f"{row.check_name} ({row.violations} rows)" for row in failed_checks
        )
        raise InvariantError(f"the scored table fails these checks: {details}")
    return report


def audit_sources(
    calls: DataFrame,
    aux_config: DataFrame,
    client_registry: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return one row per type of data quality issue in the call log, with its affected call count.

    Most checks are row-level and need no shuffle; the other two shuffle only their keys.
    """
    calls = calls.withColumn("phone", trim_phone("phone"))
    has_phone = F.expr("coalesce(phone, '') <> ''")
    issue_conditions = {
        "null_client": F.expr("client_id IS NULL"),
        "missing_phone": ~has_phone,
        "malformed_phone": has_phone & ~is_well_formed("phone"),
        "null_time": F.expr("call_ts IS NULL"),
        "future_time": F.col("call_ts") > timestamp_ntz_lit(settings.as_of),
        "bad_flag": F.expr("(connected IN (0, 1)) IS NOT TRUE"),
        "missing_duration": F.expr("connected = 1 AND connected_secs IS NULL"),
        "negative_duration": F.expr("connected_secs < 0"),
        "code_without_answer": F.expr("connected = 0 AND code_matches > 0"),
        "multiplied": F.expr("code_matches > 1"),
    }
    row_issue_counts = with_rpc_code_matches(calls, aux_config, settings).agg(
        *named_exprs(total_rows="count(1)"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ),
    )
    unregistered = (
        filter_known_clients(calls)
        .groupBy("client_id")
        .count()
        .join(client_registry, "client_id", "anti")
        .agg(*named_exprs(unregistered_client="sum(count)"))
    )
    attempt_keys = [*PAIR_KEYS, "call_ts"]
    key_counts = calls.dropna(subset=attempt_keys).groupBy(*attempt_keys).count()
    issue_names = [*issue_conditions, "unregistered_client", "logged_twice"]
    return (
        row_issue_counts.unionByName(unregistered, allowMissingColumns=True)
        .unionByName(
            key_counts.agg(*named_exprs(logged_twice="sum(count - 1)")),
            allowMissingColumns=True,
        )
        .agg(*sum_columns("total_rows", *issue_names))
        .fillna(0)
        .unpivot("total_rows", issue_names, "fault", "bad_rows")
        .select("fault", "total_rows", "bad_rows")
    )
