"""Calibration of scores to answer probabilities using isotonic regression."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ringrank.functions.columns import named_exprs, step_function
from ringrank.models.fitting import split_train_test
from ringrank.settings import Settings
from ringrank.sources.tables import create_small_df


def fit_isotonic(scored_calls: DataFrame, settings: Settings) -> DataFrame:
    """Fit a non-decreasing answer rate per integer score bin on calls before the run month.

    Spark aggregates the calls by bin, so the fit runs on at most 101 rows.
    """
    bins = sorted(
        split_train_test(scored_calls, settings)
        .filter("NOT is_test AND score_final IS NOT NULL")
        .groupBy(F.floor("score_final").alias("score_point"))
        .agg(*named_exprs(calls="count(1)", answered="count_if(is_answered)"))
        .collect()
    )
    return create_small_df(
        scored_calls.sparkSession,
        [(*row, rate) for row, rate in zip(bins, _pool_adjacent_violators(bins))],
        "score_point int, calls bigint, answered bigint, answer_probability double",
    )


def mapped_probability(mapping: DataFrame) -> Column:
    """Look up the probability of the highest bin at or below `score_final`, or else the lowest bin.

    Returns null if `mapping`, the output of `fit_isotonic`, is empty.
    """
    rows = sorted(
        mapping.select("score_point", "answer_probability").collect(), reverse=True
    )
    if not rows:
        return F.lit(None).cast("double")
    thresholds, probabilities = zip(*rows)
    return step_function("score_final", thresholds, [*probabilities, probabilities[-1]])


def _pool_adjacent_violators(bins: list[Row]) -> list[float]:
    """Merge adjacent bins until the answer rates are non-decreasing; return one rate per bin."""
    pools: list[tuple[int, int, int]] = []
    for row in bins:
        answered, calls, num_bins = row.answered, row.calls, 1
        while pools and pools[-1][0] * calls > answered * pools[-1][1]:
            answered, calls, num_bins = map(
                sum, zip(pools.pop(), (answered, calls, num_bins))
            )
        pools.append((answered, calls, num_bins))
    return [
        answered / calls for answered, calls, num_bins in pools for _ in range(num_bins)
    ]
