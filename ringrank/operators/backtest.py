"""Backtesting of snapshot scores against calls from a later holdout period."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringrank.functions import formula
from ringrank.functions.clock import is_in_period, interval_lit, timestamp_ntz_lit
from ringrank.functions.columns import named_exprs, sum_columns
from ringrank.operators.groups import GroupedRows
from ringrank.operators.metrics import CLIENT_KEYS, PAIR_KEYS
from ringrank.operators.outcomes import FUNNEL_COUNTS, filter_known_clients
from ringrank.operators.scoring import get_top_two_phones, score_pairs
from ringrank.operators.snapshots import aggregate_history_as_of
from ringrank.settings import Period, Settings
from ringrank.sources.scratch import materialize
from ringrank.sources.tables import create_small_df

# The `backtest_pairs` columns that count holdout calls. Each call is counted once.
HOLDOUT_COUNT_COLUMNS = tuple(FUNNEL_COUNTS)

PREDICTORS = ("score_final", "score_phone", "score_client", "answer_rate_phone")

# Maps each prediction target to the column that counts its positive calls.
TARGETS = {"answered": "answered", "right_party": "rpc"}

NEXT_STEPS = ("same_phone", "second_phone", "other_phone", "none")


def backtest_pairs(
    outcomes: DataFrame,
    settings: Settings,
    period: Period,
    snapshot_at: datetime | None = None,
) -> DataFrame:
    """Return each pair's score inputs as of the snapshot, with its call counts in `period`.

    `snapshot_at` defaults to the start of the period and must not be later. Pairs missing from the
    snapshot have null inputs. One aggregation covers both history and holdout, avoiding a join.
    """
    snapshot_at = snapshot_at or period.start
    if snapshot_at > period.start:
        raise ValueError(
            "the snapshot must not know any of the calls that it is tested on"
        )
    is_holdout = is_in_period("call_ts", period)
    count_exprs = {
        name: f"{expr} FILTER (WHERE is_later)" for name, expr in FUNNEL_COUNTS.items()
    }
    return (
        filter_known_clients(outcomes)
        .filter((F.col("call_ts") < timestamp_ntz_lit(snapshot_at)) | is_holdout)
        .withColumn("is_later", is_holdout)
        .groupBy(*PAIR_KEYS)
        .agg(
            aggregate_history_as_of(snapshot_at, settings).alias("history"),
            *named_exprs(**count_exprs),
        )
        .select(*PAIR_KEYS, "history.*", *count_exprs)
    )


def score_backtest(
    outcomes: DataFrame,
    settings: Settings,
    period: Period,
    snapshot_at: datetime | None = None,
) -> DataFrame:
    """Score `backtest_pairs` as of the snapshot. Pairs missing from it get null scores."""
    pairs = backtest_pairs(outcomes, settings, period, snapshot_at)
    return score_pairs(pairs, settings, keep=HOLDOUT_COUNT_COLUMNS)


def compute_discrimination_metrics(
    scored: DataFrame,
    predictors: Sequence[str] = PREDICTORS,
    targets: dict[str, str] = TARGETS,
) -> DataFrame:
    """Compute the exact ROC AUC and Kolmogorov-Smirnov statistic per predictor and target.

    Each row of `scored` is weighted by `calls`. Only distinct predictor values are sorted.
    """
    count_cols = ["calls", *targets.values()]
    value_counts = (
        scored.filter("calls > 0")
        .dropna(subset=list(predictors))
        .unpivot(count_cols, list(predictors), "predictor", "value")
        .groupBy("predictor", "value")
        .agg(
            *sum_columns("calls"),
            *named_exprs(
                **{name: f"sum({column})" for name, column in targets.items()}
            ),
        )
        .unpivot(["predictor", "value", "calls"], list(targets), "target", "hits")
        .withColumn("misses", F.expr("calls - hits"))
    )
    grid = create_small_df(
        scored.sparkSession,
        product(predictors, targets),
        "predictor string, target string",
    )
    metric_exprs = named_exprs(
        positives="sum(hits)",
        negatives="sum(misses)",
        auc="sum(try_divide(hits, positives) * try_divide(misses_so_far - misses / 2, negatives))",
        ks="max(abs(try_divide(hits_so_far, positives) - try_divide(misses_so_far, negatives)))",
    )
    metrics = (
        GroupedRows.of(materialize(value_counts), grid.columns)
        .ordered_by("value")
        .with_totals(positives=(F.sum, "hits"), negatives=(F.sum, "misses"))
        .with_running(hits_so_far=(F.sum, "hits"), misses_so_far=(F.sum, "misses"))
        .rows()
        .groupBy(*grid.columns)
        .agg(*metric_exprs)
    )
    return grid.join(metrics, grid.columns, "left").fillna(
        0, ["positives", "negatives"]
    )


def cutoff_curve(scored: DataFrame) -> DataFrame:
    """Compute retained volume, calls saved and contacts lost at each integer cutoff, 0 to 100."""
    count_cols = ["pairs", "clients", *HOLDOUT_COUNT_COLUMNS]
    # A client is retained as long as its best pair is, so count it at that pair's score.
    counts_by_score = (
        scored.filter("score_final IS NOT NULL")
        .groupBy(F.floor("score_final").cast("int").alias("cutoff"))
        .agg(
            *named_exprs(pairs="count(1)", clients="count_if(is_best)"),
            *sum_columns(*HOLDOUT_COUNT_COLUMNS),
        )
    )
    cutoffs = create_small_df(scored.sparkSession, zip(range(101)), "cutoff int")
    # Unpartitioned windows are safe here because the result has only 101 rows.
    cumulative_window = Window.orderBy(F.desc("cutoff"))
    global_window = Window.partitionBy()
    return (
        cutoffs.join(counts_by_score, "cutoff", "left")
        .fillna(0)
        .select(
            "cutoff",
            *(
                F.sum(name).over(cumulative_window).alias(f"{name}_kept")
                for name in count_cols
            ),
            *(F.sum(name).over(global_window).alias(name) for name in ("calls", "rpc")),
        )
        .selectExpr(
            "* EXCEPT (calls, rpc)",
            "try_divide(answered_kept, calls_kept) AS hit_rate",
            "try_divide(calls - calls_kept, calls) AS calls_saved_share",
            "try_divide(rpc - rpc_kept, rpc) AS rpc_lost_share",
        )
    )


def evaluate_weight_grid(
    scored: DataFrame,
    settings: Settings,
    phone_percents: Sequence[int],
    rate_percents: Sequence[int],
) -> DataFrame:
    """Compute the Brier score and outcome correlation over a grid of phone and rate weights.

    In each layer, the weight not assigned to answer rate is split evenly over recency and relief.
    """
    phone = settings.weights.phone
    client = settings.weights.client
    is_on_grid = (
        phone.rate == client.rate and phone.recency == phone.relief == client.recency
    )
    current_weights = (phone.share, phone.rate) if is_on_grid else None
    weight_cols = ["phone_percent", "rate_percent"]
    grid = create_small_df(
        scored.sparkSession,
        [
            (p, r, (p / 100, r / 100) == current_weights)
            for p, r in product(phone_percents, rate_percents)
        ],
        "phone_percent int, rate_percent int, is_current boolean",
    )
    factors = formula.factors(settings)
    phone_share = F.col("phone_percent") / 100
    rate_share = F.col("rate_percent") / 100
    phone_score, client_score = (
        rate_share * F.col(f"rate_{layer}")
        + (1 - rate_share) / 2 * F.expr(f"recency_{layer} + relief_{layer}")
        for layer in ("phone", "client")
    )
    moments = named_exprs(
        calls="sum(calls)",
        mean_y="sum(answered) / sum(calls)",
        mean_p="sum(calls * p) / sum(calls)",
        mean_pp="sum(calls * p * p) / sum(calls)",
        mean_py="sum(answered * p) / sum(calls)",
        varies="max(p) - min(p) > 1e-12",
    )
    results = (
        scored.filter("calls > 0 AND score_final IS NOT NULL")
        .groupBy(*(factor.alias(name) for name, factor in factors.items()))
        .agg(*sum_columns("calls", "answered"))
        .withColumn("phone_percent", F.explode(F.lit(list(phone_percents))))
        .withColumn("rate_percent", F.explode(F.lit(list(rate_percents))))
        .withColumn("p", phone_share * phone_score + (1 - phone_share) * client_score)
        .groupBy(*weight_cols)
        .agg(*moments)
    )
    return grid.join(results, weight_cols, "left").selectExpr(
        *grid.columns,
        "coalesce(calls, 0) AS calls",
        "mean_y - 2 * mean_py + mean_pp AS brier",
        """CASE WHEN varies THEN try_divide(
               mean_py - mean_p * mean_y, sqrt((mean_pp - mean_p * mean_p) * mean_y * (1 - mean_y))
           ) END AS correlation""",
    )


def analyze_retries(
    outcomes: DataFrame, settings: Settings, period: Period, max_delay: timedelta
) -> DataFrame:
    """Summarize the next number dialed and its outcome after a client's best one is unanswered."""
    snapshot_pairs = backtest_pairs(outcomes, settings, period).filter(
        "attempts_phone IS NOT NULL"
    )
    top_phones = materialize(
        get_top_two_phones(snapshot_pairs, settings).select(
            *CLIENT_KEYS, "phone_1", "phone_2"
        )
    )
    calls = filter_known_clients(outcomes).filter(
        is_in_period("call_ts", Period(period.start, period.end + max_delay))
    )
    calls = calls.select(*PAIR_KEYS, "call_ts", "call_id", "is_answered", "is_rpc")
    next_step_sql = """CASE WHEN phone <=> phone_1 THEN 'same_phone'
                   WHEN phone <=> phone_2 THEN 'second_phone'
                   ELSE 'other_phone' END AS next_step"""
    per_timestamp_aggs = named_exprs(
        misses="count_if(NOT is_answered AND phone <=> phone_1)",
        first_call=f"min(struct(call_ts, call_id, {next_step_sql}, is_answered, is_rpc))",
    )
    is_within_max_delay = F.col("next.call_ts") <= F.col("call_ts") + interval_lit(
        max_delay
    )
    retry_counts = (
        GroupedRows.of(calls, CLIENT_KEYS)
        .with_lookup(top_phones, "inner")
        .map(lambda df: df.groupBy(*CLIENT_KEYS, "call_ts").agg(*per_timestamp_aggs))
        .ordered_by(F.desc("call_ts"))
        .with_preceding(next=(F.min, "first_call"))
        .rows()
        .filter(is_in_period("call_ts", period))
        .withColumn("next", F.when(is_within_max_delay, F.col("next")))
        .groupBy(F.coalesce("next.next_step", F.lit("none")).alias("next_step"))
        .agg(
            *named_exprs(
                misses="sum(misses)",
                answered="sum(misses) FILTER (WHERE next.is_answered)",
                rpc="sum(misses) FILTER (WHERE next.is_rpc)",
            )
        )
    )
    return (
        create_small_df(outcomes.sparkSession, zip(NEXT_STEPS), "next_step string")
        .join(retry_counts, "next_step", "left")
        .fillna(0)
        .withColumn("recovery_rate", F.try_divide("answered", "misses"))
    )
