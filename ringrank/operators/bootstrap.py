"""Confidence intervals for class hit rates using a client-level cluster bootstrap (Efron 1979)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringrank.functions.columns import named_exprs, sum_columns
from ringrank.sources.scratch import materialize

# Number of tasks that each class's resampling is distributed across.
BLOCKS = 16


def bootstrap_hit_rate_intervals(
    scored: DataFrame, confidence: float, num_resamples: int
) -> DataFrame:
    """Compute percentile intervals per score class from the output of `score_backtest`.

    Clients with the same call and answer counts are interchangeable, so each resample is a single
    multinomial draw over a histogram of those counts, which has far fewer bins than clients.
    """
    if not 0 < confidence < 1 or num_resamples < 1:
        raise ValueError(
            "confidence must lie between 0 and 1, and resamples must be positive"
        )
    histogram = materialize(
        scored.where("calls > 0 AND score_class IS NOT NULL")
        .groupBy("score_class", "client_id")
        .agg(*sum_columns("calls", "answered"))
        .groupBy("score_class", "calls", "answered")
        .agg(*named_exprs(clients="count(1)"))
        .withColumn("block", F.pmod(F.xxhash64("calls", "answered"), F.lit(BLOCKS)))
    )
    tail = (1 - confidence) / 2
    intervals = (
        _resample(histogram, num_resamples)
        .groupBy("score_class", "resample")
        .agg(*named_exprs(rate="sum(answered) / sum(calls)"))
        .groupBy("score_class")
        .agg(
            *named_exprs(
                ci_low=f"percentile_disc({tail}) WITHIN GROUP (ORDER BY rate)",
                ci_high=f"percentile_disc({1 - tail}) WITHIN GROUP (ORDER BY rate)",
            )
        )
    )
    observed = histogram.groupBy("score_class").agg(
        *named_exprs(
            clients="sum(clients)",
            calls="sum(clients * calls)",
            hit_rate="sum(clients * answered) / sum(clients * calls)",
        )
    )
    return observed.join(intervals, "score_class")


def _resample(histogram: DataFrame, num_resamples: int) -> DataFrame:
    """Return per-block call and answer counts for every resample.

    Sampling has two stages. The first allocates a class's draws to its blocks, using a shared seed
    so that every block computes the same allocation. The second samples within each block.
    """

    def resample_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        score_class, block_id = key
        block = block.sort_values(["calls", "answered"])
        sizes = np.asarray(block["block_sizes"].iloc[0])
        seed = list(score_class.encode())
        class_rng = np.random.default_rng(seed)
        block_rng = np.random.default_rng([*seed, block_id + 1])
        draws = class_rng.multinomial(sizes.sum(), sizes / sizes.sum(), num_resamples)[
            :, block_id
        ]
        probs = block["clients"].to_numpy() / sizes[block_id]
        counts = block[["calls", "answered"]].to_numpy()
        batches = np.array_split(draws, 1 + num_resamples * len(block) // 1_000_000)
        calls, answered = np.vstack(
            [block_rng.multinomial(n, probs) @ counts for n in batches]
        ).T
        columns = {
            "resample": np.arange(num_resamples),
            "calls": calls,
            "answered": answered,
        }
        return pd.DataFrame({"score_class": score_class, **columns})

    size_exprs = (
        f"sum(if(block = {block_id}, clients, 0))" for block_id in range(BLOCKS)
    )
    block_sizes = histogram.groupBy("score_class").agg(
        *named_exprs(block_sizes=f"array({', '.join(size_exprs)})")
    )
    return (
        histogram.join(F.broadcast(block_sizes), "score_class")
        .repartition(BLOCKS, "score_class", "block")
        .groupBy("score_class", "block")
        .applyInPandas(
            resample_block,
            "score_class string, resample long, calls long, answered long",
        )
    )
