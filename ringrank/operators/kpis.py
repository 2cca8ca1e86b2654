"""KPIs for evaluating the score, computed from the output of `score_backtest`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringrank.functions.clock import is_in_period
from ringrank.functions.columns import named_exprs, sum_columns
from ringrank.operators.backtest import HOLDOUT_COUNT_COLUMNS
from ringrank.operators.outcomes import filter_known_clients
from ringrank.settings import SCORE_CLASSES, UNSCORED, Period
from ringrank.sources.tables import create_small_df


@dataclass(frozen=True)
class KpiTarget:
    """A threshold that a KPI must be strictly above, or strictly below if `from_above` is False."""

    value: float
    from_above: bool = True

    def is_met(self, actual):
        """Check whether `actual`, a number or a Column, meets the target."""
        return actual > self.value if self.from_above else actual < self.value


KPI_TARGETS = {
    "hit_rate_a": KpiTarget(0.40),
    "hit_rate_e": KpiTarget(0.08, from_above=False),
    "lift_a_e": KpiTarget(5.0),
    "attempt_reduction": KpiTarget(0.25),
    "best_phone_share": KpiTarget(0.60),
}


def hit_rates(scored: DataFrame) -> DataFrame:
    """Compute holdout call counts and hit rates per score class, with a row for unscored pairs."""
    labels = create_small_df(
        scored.sparkSession, zip([*SCORE_CLASSES, UNSCORED]), "score_class string"
    )
    labeled = scored.fillna({"score_class": UNSCORED})
    counts = labeled.groupBy("score_class").agg(*sum_columns(*HOLDOUT_COUNT_COLUMNS))
    return (
        labels.join(counts, "score_class", "left")
        .fillna(0)
        .withColumn("hit_rate", F.try_divide("answered", "calls"))
        .withColumn("rpc_hit_rate", F.try_divide("rpc", "calls"))
    )


def contacts_by_rank(ranked: DataFrame) -> DataFrame:
    """Aggregate holdout calls to clients in the snapshot by the rank of the dialed phone."""
    rank_group = """CASE WHEN score_phone IS NULL THEN 'new'
                         WHEN phone_rank >= 4 THEN '4+'
                         ELSE CAST(phone_rank AS STRING) END"""
    total_contacts = F.sum("rpc").over(Window.partitionBy("several_phones"))
    return (
        ranked.filter("calls > 0 AND phones_client > 0")
        .groupBy(
            *named_exprs(several_phones="phones_client > 1", rank_group=rank_group)
        )
        .agg(*sum_columns(*HOLDOUT_COUNT_COLUMNS))
        .withColumn("hit_rate", F.expr("answered / calls"))
        .withColumn("rpc_share", F.try_divide("rpc", total_contacts))
    )


def class_kpis(scored: DataFrame, *extra_sum_cols: str) -> dict[str, float | None]:
    """Return the top and bottom class hit rates, their ratio, and the sums of `extra_sum_cols`."""
    class_filters = {
        "a": F.col("score_class") == SCORE_CLASSES[0],
        "e": F.col("score_class") == SCORE_CLASSES[-1],
    }
    rates = [
        F.try_divide(
            F.sum(F.when(condition, F.col("answered"))),
            F.sum(F.when(condition, F.col("calls"))),
        ).alias(f"hit_rate_{label}")
        for label, condition in class_filters.items()
    ]
    lift = F.try_divide("hit_rate_a", "hit_rate_e")
    return (
        scored.agg(*rates, *sum_columns(*extra_sum_cols))
        .withColumn("lift_a_e", lift)
        .first()
        .asDict()
    )


def scorecard(
    scored: DataFrame, calls: DataFrame, period: Period, baseline: Period
) -> DataFrame:
    """Compare the five KPIs with their targets. `calls` provides the call volume for `baseline`."""
    contacts = scored.selectExpr(
        "*", "if(is_best, rpc, 0) AS on_best", "if(phones_client > 0, rpc, 0) AS on_any"
    )
    metrics = class_kpis(contacts, "calls", "on_best", "on_any")
    daily_calls = (metrics["calls"] or 0) / period.days
    baseline_daily_calls = (
        filter_known_clients(calls).filter(is_in_period("call_ts", baseline)).count()
        / baseline.days
    )
    if baseline_daily_calls:
        metrics["attempt_reduction"] = 1 - daily_calls / baseline_daily_calls
    if metrics["on_any"]:
        metrics["best_phone_share"] = metrics["on_best"] / metrics["on_any"]
    rows = []
    for name, target in KPI_TARGETS.items():
        actual = metrics.get(name)
        rows.append(
            (
                name,
                actual,
                target.value,
                None if actual is None else target.is_met(actual),
            )
        )
    schema = "kpi string, kpi_value double, target double, met boolean"
    return create_small_df(scored.sparkSession, rows, schema)
