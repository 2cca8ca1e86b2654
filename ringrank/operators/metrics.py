"""Call history metrics aggregated per client-phone pair and per client."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringrank.functions.columns import named_exprs
from ringrank.functions.rates import plain_rate
from ringrank.operators.groups import Aggregate, aggregate_columns
from ringrank.operators.outcomes import filter_known_clients
from ringrank.operators.tasks import repartition_by_keys, estimate_row_count
from ringrank.settings import Settings

CLIENT_KEYS = ("client_id",)
PAIR_KEYS = ("client_id", "phone")
CELL_KEYS = (*PAIR_KEYS, "campaign_id", "mailing_id")

# Aggregates over classified calls. Partial aggregates of disjoint sets of calls can be merged.
TOTALS = {
    "attempts_phone": "sum(code_rows)",
    "answered_phone": "sum(if(is_answered, code_rows, 0))",
    "rpc_phone": "sum(if(is_rpc, code_rows, 0))",
    "attempts_30d_phone": "sum(if(is_recent, code_rows, 0))",
    "answered_30d_phone": "sum(if(is_recent AND is_answered, code_rows, 0))",
    "timed_calls": "sum(if(is_answered AND connected_secs IS NOT NULL, code_rows, 0))",
    "talk_secs": "sum(if(is_answered, coalesce(connected_secs, 0) * code_rows, 0))",
    "first_call_ts": "min(call_ts)",
    "last_call_ts": "max(call_ts)",
}

# Unpivot each row into a campaign row and a mailing row to count the distinct IDs of each type.
UNPIVOT_IDS_SQL = (
    "stack(2, 'campaign', campaign_id, 'mailing', mailing_id) AS (seen, id)"
)
DISTINCT_COUNTS = {
    "distinct_campaigns": "count(id) FILTER (WHERE seen = 'campaign')",
    "distinct_mailings": "count(id) FILTER (WHERE seen = 'mailing')",
}

PHONE_METRICS = (
    "attempts_phone",
    "answered_phone",
    "rpc_phone",
    "answer_rate_phone",
    "rpc_rate_phone",
    "first_call_ts",
    "last_call_ts",
    "days_since_last_phone",
    "attempts_30d_phone",
    "answered_30d_phone",
    "distinct_campaigns",
    "distinct_mailings",
    "avg_connected_secs_phone",
)

CLIENT_METRICS = (
    "attempts_client",
    "answered_client",
    "rpc_client",
    "answer_rate_client",
    "days_since_last_client",
    "attempts_30d_client",
    "answered_30d_client",
    "phones_client",
)


def merge_totals_exprs(where: str = "true") -> list[Column]:
    """Return aggregate expressions that merge the partial totals of rows matching `where`."""
    merge_funcs = {"first_call_ts": "min", "last_call_ts": "max"}
    return named_exprs(
        **{
            n: f"{merge_funcs.get(n, 'sum')}({n}) FILTER (WHERE {where})"
            for n in TOTALS
        }
    )


def days_since_last(
    settings: Settings, last_call: Column | str = "last_call_ts"
) -> Column:
    """Return calendar days from the last call to the run date; negative for a future-dated call."""
    return F.datediff(F.lit(settings.run_date), F.to_date(last_call))


def with_phone_rates(totals: DataFrame, settings: Settings) -> DataFrame:
    """Add metrics derived from a pair's totals. Mean talk time is truncated to whole seconds."""
    return totals.withColumns(
        {
            "answer_rate_phone": plain_rate(
                F.col("answered_phone"), F.col("attempts_phone")
            ),
            "rpc_rate_phone": plain_rate(F.col("rpc_phone"), F.col("answered_phone")),
            "days_since_last_phone": days_since_last(settings),
            "avg_connected_secs_phone": F.expr(
                "if(timed_calls = 0, 0, talk_secs DIV timed_calls)"
            ),
        }
    )


def pair_totals(
    outcomes: DataFrame,
    settings: Settings,
    keys: Sequence[str] = PAIR_KEYS,
    **extra_aggs: str,
) -> DataFrame:
    """Compute phone metrics in one shuffle, omitting the two distinct counts unused by scoring.

    Keyword arguments specify additional aggregates as SQL expressions.
    """
    totals = (
        filter_known_clients(outcomes)
        .groupBy(*keys)
        .agg(*named_exprs(**TOTALS, **extra_aggs))
    )
    return with_phone_rates(totals, settings)


def pair_metrics(outcomes: DataFrame, settings: Settings) -> DataFrame:
    """Compute all phone metrics, one row per pair.

    Calls are pre-aggregated by campaign and mailing, which reduces even a hot key such as a test
    number to one row per mailing and input partition. Using two `count_distinct` aggregates would
    instead expand every call into three rows before the shuffle.
    """
    row_count = estimate_row_count(outcomes)
    return metrics_from_cells(cell_totals(outcomes, row_count), settings, row_count)


def cell_totals(outcomes: DataFrame, row_count: int | None = None) -> DataFrame:
    """Compute partial totals per cell (pair, campaign and mailing) and input partition.

    The `row_count` calls are repartitioned before aggregation; otherwise a scan task's hash table
    would grow with the size of its input files. Keying on the partition ID spreads skewed cells.
    """
    keys = (*CELL_KEYS, "_partition")
    calls = filter_known_clients(outcomes).withColumn(
        "_partition", F.spark_partition_id()
    )
    return (
        repartition_by_keys(calls, keys, row_count)
        .groupBy(*keys)
        .agg(*named_exprs(**TOTALS))
        .drop("_partition")
    )


def metrics_from_cells(
    cells: DataFrame, settings: Settings, row_count: int | None = None
) -> DataFrame:
    """Compute all phone metrics from the cell totals of `row_count` calls.

    A cell may span several rows. After partitioning by pair, the two distinct counts need no extra
    shuffle or in-memory set. The partition count is chosen to keep each task's hash tables small.
    """
    totals = (
        repartition_by_keys(cells, PAIR_KEYS, row_count)
        .selectExpr("*", UNPIVOT_IDS_SQL)
        .groupBy(*PAIR_KEYS, "seen", "id")
        .agg(*merge_totals_exprs(where="seen = 'campaign'"))
        .groupBy(*PAIR_KEYS)
        .agg(*merge_totals_exprs(), *named_exprs(**DISTINCT_COUNTS))
    )
    return with_phone_rates(totals, settings).selectExpr(*PAIR_KEYS, *PHONE_METRICS)


def client_totals(pair_columns: Collection[str]) -> dict[str, Aggregate]:
    """Return the pair-to-client rollup aggregates for the counts present in `pair_columns`.

    A pair with null metrics has no call history yet and is excluded from the client's phone count.
    """
    count_names = ("attempts", "answered", "rpc", "attempts_30d", "answered_30d")
    return {
        **{
            f"{c}_client": (F.sum, f"{c}_phone")
            for c in count_names
            if f"{c}_phone" in pair_columns
        },
        "days_since_last_client": (F.min, "days_since_last_phone"),
        "phones_client": (F.sum, F.expr("if(attempts_phone IS NULL, 0, 1)")),
    }


def roll_up_clients(pairs: DataFrame) -> DataFrame:
    """Aggregate metrics per client. The answer rate is a ratio of sums, not a mean of rates."""
    totals = pairs.groupBy(*CLIENT_KEYS).agg(
        *aggregate_columns(client_totals(pairs.columns))
    )
    answer_rate = plain_rate(F.col("answered_client"), F.col("attempts_client"))
    return totals.withColumn("answer_rate_client", answer_rate)
