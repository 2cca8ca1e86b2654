"""Approximate metrics from mergeable sketches, where exact values would need a large shuffle."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringrank.functions.clock import epoch_day, date_to_epoch_day, is_in_period
from ringrank.functions.columns import named_exprs, sum_columns
from ringrank.operators.outcomes import filter_known_clients
from ringrank.settings import Period, Settings, start_of_day

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Number of tasks that partially merge frequent-items sketches before the final single-task merge.
MERGE_TASKS = 256


def _hll_sketch_sql(expr: str) -> str:
    return f"hll_sketch_agg({expr}, {HLL_BITS})"


def _estimate_distinct(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(
        f"approx_{sketch_col}"
    )


def campaign_reach(calls: DataFrame) -> DataFrame:
    """Estimate distinct clients and phones per campaign and month, merging sketches for subtotals."""
    keys = ["campaign_id", "call_month"]
    # HLL sketches ignore empty strings, so hash the phone to count them like any other value.
    phone_hash = "if(phone IS NULL, NULL, xxhash64(phone))"
    grain = """CASE WHEN grouping(campaign_id) = 1 THEN 'month'
                    WHEN grouping(call_month) = 1 THEN 'campaign'
                    ELSE 'campaign_month' END"""
    return (
        calls.filter("campaign_id IS NOT NULL")
        .groupBy(
            "campaign_id", F.trunc(F.to_date("call_ts"), "month").alias("call_month")
        )
        .agg(
            *named_exprs(
                calls="count(1)",
                clients=_hll_sketch_sql("client_id"),
                phones=_hll_sketch_sql(phone_hash),
            )
        )
        .groupingSets([keys, keys[:1], keys[1:]], *keys)
        .agg(
            *named_exprs(grain=grain),
            *sum_columns("calls"),
            _estimate_distinct("clients"),
            _estimate_distinct("phones"),
        )
        .select("grain", *keys, "calls", "approx_clients", "approx_phones")
    )


def rolling_reach(
    outcomes: DataFrame, settings: Settings, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct clients dialed and reached in the trailing window before each run date.

    Run dates range from `start_date` to `end_date`, inclusive. Each day is sketched once, and the
    sketches rather than the calls are replicated across windows.
    """
    run_days = outcomes.sparkSession.range(
        date_to_epoch_day(start_date), date_to_epoch_day(end_date) + 1
    )
    sketches = named_exprs(
        calls="count(1)",
        dialed=_hll_sketch_sql("client_id"),
        reached=_hll_sketch_sql("if(is_rpc, client_id, NULL)"),
    )
    window_totals = (
        filter_known_clients(outcomes)
        .filter(
            is_in_period(
                "call_ts",
                Period(
                    start_of_day(start_date) - settings.window, start_of_day(end_date)
                ),
            )
        )
        .groupBy(epoch_day("call_ts").alias("day"))
        .agg(*sketches)
        .selectExpr(
            "*", f"explode(sequence(day + 1, day + {settings.window_days})) AS id"
        )
        .groupBy("id")
        .agg(
            *sum_columns("calls"),
            _estimate_distinct("dialed"),
            _estimate_distinct("reached"),
        )
    )
    return (
        run_days.join(window_totals, "id", "left")
        .fillna(0)
        .selectExpr("date_from_unix_date(id) AS run_date", "* EXCEPT (id)")
    )


def score_cutoffs(best_phones: DataFrame, step_percent: int) -> DataFrame:
    """Estimate score cutoffs for the top N% of clients, in increments of `step_percent`."""
    if not 0 < step_percent < 100:
        raise ValueError(f"step_percent must lie between 0 and 100, got {step_percent}")
    top_percents = list(range(step_percent, 100, step_percent))
    quantiles = [(100 - percent) / 100 for percent in top_percents]
    cutoffs = F.percentile_approx("score_final", quantiles, QUANTILE_ACCURACY)
    return (
        best_phones.agg(F.count("*").alias("clients"), cutoffs.alias("cutoffs"))
        .select("*", F.posexplode(F.lit(top_percents)).alias("place", "top_percent"))
        .selectExpr("top_percent", "clients", "cutoffs[place] AS cutoff")
    )


def talk_time_quantiles(outcomes: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of talk time per campaign and outcome."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        F.col("connected_secs").cast("double"),
        [p / 100 for p in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        outcomes.filter("is_answered AND connected_secs >= 0")
        .groupBy("campaign_id", "outcome")
        .agg(
            F.count("*").alias("calls"),
            *(quantiles[i].alias(f"p{p}_secs") for i, p in enumerate(percentiles)),
        )
    )


def frequent_numbers(calls: DataFrame, min_share: float) -> DataFrame:
    """Return every phone with at least `min_share` of all calls, and none below half that share.

    Each task aggregates its calls into one frequent-items sketch (Misra and Gries 1982), so only
    sketches are shuffled. The sketch is sized to keep the error below a quarter of `min_share`.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"min_share must lie from 0.0001 to 1, got {min_share}")
    max_tracked = int(16 / min_share)
    top_k = int(2 / min_share)
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        calls.filter("phone IS NOT NULL")
        .select("phone", (F.spark_partition_id() % MERGE_TASKS).alias("task"))
        .groupBy("task")
        .agg(
            *named_exprs(
                calls="count(1)",
                sketch=f"approx_top_k_accumulate(phone, {max_tracked})",
            )
        )
        # Merging zero sketches fails, so group by a constant key: empty input then yields no groups.
        .groupBy(F.expr(f"task DIV {MERGE_TASKS}"))
        .agg(*named_exprs(total_calls="sum(calls)", top=top_k_sql))
        .selectExpr("inline(top) AS (phone, approx_calls)", "total_calls")
        .filter(F.col("approx_calls") >= F.col("total_calls") * (0.75 * min_share))
    )
