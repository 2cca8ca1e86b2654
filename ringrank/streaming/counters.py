"""Streaming tables of running aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringrank.functions.clock import is_in_period, hour_start
from ringrank.functions.columns import named_exprs, sum_columns
from ringrank.functions.joins import join_null_safe
from ringrank.operators import changes, metrics, scoring
from ringrank.operators.kpis import KPI_TARGETS
from ringrank.operators.metrics import CLIENT_KEYS, PAIR_KEYS
from ringrank.operators.outcomes import FUNNEL_COUNTS, filter_known_clients
from ringrank.settings import SCORE_CLASSES, UNSCORED, Period, Settings
from ringrank.sources.layout import Layout
from ringrank.sources.outputs import KeyedTable, Ledger
from ringrank.streaming.arrivals import deduplicate_stream
from ringrank.streaming.history import BatchClients
from ringrank.streaming.live import StreamingTable, ChangeSet

HIT_RATE_COLUMNS = """call_date date, score_class string, calls bigint, answered bigint, rpc bigint,
    hit_rate double, off_target boolean"""


def track_call_states(feed: DataFrame, job_dir: str) -> StreamingTable:
    """Track the latest state and change count of each call in the change feed."""
    deduplicated = deduplicate_stream(changes.filter_valid_changes(feed), ["change_id"])
    states = changes.get_latest_changes(deduplicated, *named_exprs(changes="count(1)"))
    return StreamingTable(states, job_dir, ["call_id"])


def track_hourly_funnel(outcomes: DataFrame, job_dir: str) -> StreamingTable:
    """Track calls, answers, right-party contacts and talk time per hour and campaign."""
    talk_secs = "sum(if(is_answered, coalesce(connected_secs, 0), 0))"
    hourly_funnel = (
        outcomes.groupBy(hour_start("call_ts").alias("hour_start"), "campaign_id")
        .agg(*named_exprs(**FUNNEL_COUNTS, talk_secs=talk_secs))
        .withColumn("answer_rate", F.expr("answered / calls"))
    )
    return StreamingTable(hourly_funnel, job_dir, ["hour_start", "campaign_id"])


def track_pair_metrics(
    outcomes: DataFrame, settings: Settings, job_dir: str
) -> StreamingTable:
    """Track phone metrics for each client-phone pair.

    Exact distinct counts are computed by emitting a separate row for the first occurrence of each
    campaign or mailing per pair and counting those rows. This keeps every state entry fixed-size.
    """
    calls = filter_known_clients(outcomes)
    unpivoted = calls.selectExpr(*PAIR_KEYS, metrics.UNPIVOT_IDS_SQL).filter(
        "id IS NOT NULL"
    )
    totals = (
        calls.unionByName(
            deduplicate_stream(unpivoted, unpivoted.columns), allowMissingColumns=True
        )
        .groupBy(*PAIR_KEYS)
        .agg(*named_exprs(**metrics.TOTALS, **metrics.DISTINCT_COUNTS))
    )
    pair_metrics = metrics.with_phone_rates(totals, settings).select(
        *PAIR_KEYS, *metrics.PHONE_METRICS
    )
    return StreamingTable(pair_metrics, job_dir, PAIR_KEYS)


def best_phones(
    outcomes: DataFrame, register: DataFrame, settings: Settings, job_dir: str
) -> StreamingTable:
    """Track each client's best phone number and its scores.

    If the best number's score drops, any other number may replace it. Totals are therefore stored
    for all pairs, and each micro-batch re-ranks the pairs of the clients it contains.
    """

    def merge_pair_totals(totals: DataFrame) -> DataFrame:
        return totals.groupBy(*PAIR_KEYS).agg(*metrics.merge_totals_exprs())

    spark = outcomes.sparkSession
    history = Ledger(
        spark, f"{job_dir}/history", merge_pair_totals, Layout.by(spark, "client_id")
    )

    def compute_changes(
        calls: DataFrame, batch_id: int, table: KeyedTable
    ) -> ChangeSet:
        history.append(
            calls.groupBy(*PAIR_KEYS).agg(*named_exprs(**metrics.TOTALS)), batch_id
        )
        clients = BatchClients(calls)
        totals = merge_pair_totals(clients.stored_in(history))
        codes = clients.among(register)
        best_pairs = scoring.get_best_pairs(
            metrics.with_phone_rates(totals, settings), settings
        )
        columns = [
            "client_id",
            "client_code",
            "phone",
            "phones_client",
            "attempts_client",
        ]
        return ChangeSet(
            scoring.with_client_code(best_pairs, codes).select(
                *columns, *scoring.SCORE_OUTPUTS
            )
        )

    return StreamingTable(
        filter_known_clients(outcomes), job_dir, CLIENT_KEYS, compute_changes
    )


def track_daily_hit_rates(
    outcomes: DataFrame, snapshot: Ledger, period: Period, job_dir: str
) -> StreamingTable:
    """Track the daily hit rate during `period`, by each pair's score class in `snapshot`."""
    keys = ["call_date", "score_class"]
    hit_rate = F.expr("answered / calls")
    score_class = F.col("score_class")
    off_target = (
        F.when(
            score_class == SCORE_CLASSES[0], ~KPI_TARGETS["hit_rate_a"].is_met(hit_rate)
        )
        .when(
            score_class == SCORE_CLASSES[-1],
            ~KPI_TARGETS["hit_rate_e"].is_met(hit_rate),
        )
        .otherwise(False)
    )

    def compute_changes(
        calls: DataFrame, batch_id: int, table: KeyedTable
    ) -> ChangeSet:
        classes = BatchClients(calls).stored_in(snapshot)
        # Pre-aggregate by pair and day so that hot keys don't skew the join.
        grouped = calls.groupBy(F.to_date("call_ts").alias("call_date"), *PAIR_KEYS)
        counts = join_null_safe(
            grouped.agg(*named_exprs(**FUNNEL_COUNTS)), classes, PAIR_KEYS, "left"
        )
        counts = counts.fillna({"score_class": UNSCORED}).select(*keys, *FUNNEL_COUNTS)
        if table.exists():
            counts = counts.unionByName(table.read().select(*counts.columns))
        totals = counts.groupBy(*keys).agg(*sum_columns(*FUNNEL_COUNTS))
        return ChangeSet(
            totals.withColumns({"hit_rate": hit_rate, "off_target": off_target})
        )

    return StreamingTable(
        filter_known_clients(outcomes).filter(is_in_period("call_ts", period)),
        job_dir,
        keys,
        compute_changes,
    )
