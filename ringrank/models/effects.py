"""Estimate each campaign's effect on the answer rate, controlling for the numbers it dials.

The model is answered = overall rate + pair effect + campaign effect, with a ridge penalty on every
effect. Given the campaign effects, each pair effect has a closed form. Substituting it leaves a
linear system with one unknown per campaign:

    (calls + ridge) * effect - overlap @ effect = surplus

Here `overlap` sums, over all pairs, the outer product of the pair's calls per campaign divided by
the pair's calls + ridge, and `surplus` is the campaign's answers beyond what its pairs explain.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringrank.functions.columns import named_exprs, sum_columns
from ringrank.models.fitting import ConvergenceError
from ringrank.operators.lookups import lookup
from ringrank.operators.metrics import PAIR_KEYS
from ringrank.operators.outcomes import filter_known_clients
from ringrank.sources.scratch import materialize
from ringrank.sources.tables import create_small_df

# Up to this many campaigns, the system is assembled in one pass and solved directly.
MAX_DIRECT_CAMPAIGNS = 500

# The iterative solver fails after this many iterations without reducing the residual.
MAX_IDLE_STEPS = 50

# Each window partition has one row per campaign, regardless of the pair's call volume.
_SAME_PAIR = f"OVER (PARTITION BY {', '.join(PAIR_KEYS)})"


def adjusted_answer_rates(calls: DataFrame, ridge: float) -> DataFrame:
    """Return each campaign's raw answer rate and its rate adjusted for pair effects."""
    if ridge <= 0:
        raise ValueError(f"ridge must be positive, got {ridge}")
    counts_df = materialize(
        filter_known_clients(calls)
        .filter("campaign_id IS NOT NULL")
        .groupBy(*PAIR_KEYS, "campaign_id")
        .agg(*named_exprs(calls="count(1)", answered="count_if(is_answered)"))
        .selectExpr(
            "*", *(f"sum({n}) {_SAME_PAIR} AS pair_{n}" for n in ("calls", "answered"))
        )
        .withColumn("pull", F.col("calls") / (F.col("pair_calls") + ridge))
    )
    overall_rate = counts_df.selectExpr("sum(answered) / sum(calls)").first()[0] or 0.0
    surplus, pair_surplus = (
        F.col(f"{prefix}answered") - F.col(f"{prefix}calls") * overall_rate
        for prefix in ("", "pair_")
    )
    campaigns = (
        counts_df.groupBy("campaign_id")
        .agg(
            *sum_columns("calls"),
            *named_exprs(raw_rate="sum(answered) / sum(calls)"),
            F.sum(surplus - F.col("pull") * pair_surplus).alias("surplus"),
        )
        .withColumn("diagonal", F.col("calls") + float(ridge))
    )
    campaign_rows = sorted(campaigns.take(MAX_DIRECT_CAMPAIGNS + 1))
    if len(campaign_rows) <= MAX_DIRECT_CAMPAIGNS:
        effects_df = _solve_directly(counts_df, campaign_rows)
    else:
        effects_df = _solve_iteratively(counts_df, campaigns)
    adjusted_rate = (F.col("effect") + overall_rate).alias("adjusted_rate")
    return effects_df.select("campaign_id", "calls", "raw_rate", adjusted_rate)


def _solve_directly(counts_df: DataFrame, campaigns: list) -> DataFrame:
    """Sum small per-partition overlap matrices in Spark, then solve the system on the driver."""
    ids = np.array([row.campaign_id for row in campaigns], dtype=np.int64)

    def compute_partial_overlap(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        overlap = np.zeros((len(ids), len(ids)))
        for batch in batches:
            campaign_ids, weights = batch["mix"].flatten().flatten()
            row_indices = batch["mix"].value_parent_indices().to_numpy()
            dense = np.zeros((len(batch), len(ids)))
            dense[row_indices, np.searchsorted(ids, campaign_ids.to_numpy())] = (
                weights.to_numpy()
            )
            overlap += dense.T @ dense
        nonzero_indices = np.flatnonzero(overlap)
        yield pa.record_batch(
            {"entry": nonzero_indices, "value": overlap.flat[nonzero_indices]}
        )

    entries = (
        counts_df.groupBy(*PAIR_KEYS)
        .agg(*named_exprs(mix="collect_list(struct(campaign_id, sqrt(calls * pull)))"))
        .select("mix")
        .mapInArrow(compute_partial_overlap, "entry long, value double")
        .groupBy("entry")
        .agg(*sum_columns("value"))
        .toArrow()
    )
    matrix = np.diag([row.diagonal for row in campaigns])
    matrix.flat[entries["entry"].to_numpy()] -= entries["value"].to_numpy()
    effects = np.linalg.solve(matrix, np.array([row.surplus for row in campaigns]))
    return create_small_df(
        counts_df.sparkSession,
        [
            (c.campaign_id, c.calls, c.raw_rate, e)
            for c, e in zip(campaigns, effects.tolist())
        ],
        "campaign_id bigint, calls bigint, raw_rate double, effect double",
    )


def _solve_iteratively(counts_df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Solve by preconditioned conjugate gradient, storing each vector as a DataFrame column."""
    error_sql = "sum(residual * residual / diagonal)"
    state = materialize(
        campaigns.selectExpr(
            "*",
            "0D AS effect",
            "surplus AS residual",
            "surplus / diagonal AS direction",
        )
    )
    error = state.selectExpr(error_sql).first()[0]
    errors = [error]
    while error > 1e-20 * errors[0]:
        if len(errors) - errors.index(min(errors)) > MAX_IDLE_STEPS:
            raise ConvergenceError(
                f"the residual has not fallen in {MAX_IDLE_STEPS} steps"
            )
        overlap = (
            lookup(counts_df, state.select("campaign_id", "direction"), ["campaign_id"])
            .selectExpr(
                "campaign_id", f"pull * sum(calls * direction) {_SAME_PAIR} AS overlap"
            )
            .groupBy("campaign_id")
            .agg(*sum_columns("overlap"))
        )
        matvec = F.expr("diagonal * direction - overlap")
        with_overlap = materialize(state.join(overlap, "campaign_id"))
        step_size = (
            error / with_overlap.agg(F.sum(F.col("direction") * matvec)).first()[0]
        )
        next_state = with_overlap.withColumns(
            {
                "effect": F.col("effect") + F.col("direction") * step_size,
                "residual": F.col("residual") - matvec * step_size,
            }
        )
        prev_error = error
        error = next_state.selectExpr(error_sql).first()[0]
        errors.append(error)
        direction = F.expr("residual / diagonal") + F.col("direction") * (
            error / prev_error
        )
        state = next_state.withColumn("direction", direction).drop("overlap")
    return state
