"""Mix sources to target weights by upsampling and downsampling documents.

Each source's sampling rate is its target size divided by its total size. A document is emitted
`floor(rate)` times, plus once more if a hash of its id falls below the rate's fractional part, so
results are deterministic regardless of input partitioning. Per-source statistics stay in a
DataFrame throughout, which supports high-cardinality sources such as web domains.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringrank.llm.corpus import words
from ringrank.operators.groups import with_row_number
from ringrank.operators.lookups import lookup
from ringrank.sources.scratch import materialize
from ringrank.sources.tables import create_small_df


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    `weights` is either a mapping from source to weight, where unlisted sources get 0, or a sequence
    assigned round-robin to the sources sorted by name, nulls last. The total target size is
    `budget` times the corpus size. Each source's sampling rate is capped at `max_repeats`, and any
    excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), size: Column | None = None
) -> DataFrame:
    """Return each row of `docs`, unchanged, once per copy assigned by `allocate_copies`."""
    sampled = allocate_copies(docs, config, size).filter("copies > 0")
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def allocate_copies(
    docs: DataFrame, config: MixConfig = MixConfig(), size: Column | None = None
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    `size` is the document's token count and defaults to its word count.

    Returns one row per input row: `doc_id`, `source`, `size`, the source's `source_size`, `target`
    and `rate`, the number of `copies`, and the original row as the struct `row`.

    A null text or size counts as 0, and a source of size 0 gets no copies. Null is treated as its
    own source. Duplicate rows are each counted and allocated copies; rows with the same id,
    including null, share one random draw. Empty input returns an empty DataFrame.
    """
    size = F.zeroifnull(F.size(words()) if size is None else size).cast("long")
    sized_docs = docs.select(
        "doc_id", "source", size.alias("size"), F.struct("*").alias("row")
    )
    docs_with_rates = lookup(
        sized_docs,
        compute_sampling_rates(sized_docs, config),
        ["source"],
        spread_by=["doc_id"],
    )
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "doc_id"), 11) / 2**53
    base_copies = F.floor("rate")
    return docs_with_rates.withColumn(
        "copies", base_copies + (draw < F.col("rate") - base_copies).cast("long")
    )


def compute_sampling_rates(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute `source_size`, `target` and `rate` per source from `source` and `size` columns."""
    totals = materialize(
        sized_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    max_tokens = F.col("source_size") * float(config.max_repeats)
    sources = materialize(
        _with_weights(totals, config.weights).withColumn("ceiling", max_tokens)
    )
    allocation = F.col("weight") * _tokens_per_weight(sources, config.budget)
    rate = F.least(
        F.zeroifnull(F.try_divide(allocation, "source_size")), F.lit(config.max_repeats)
    )
    target = F.least(allocation, "ceiling").alias("target")
    return materialize(
        sources.select("source", "source_size", target, rate.alias("rate"))
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_small_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return lookup(sources, weights_df, ["source"], "left").fillna({"weight": 0.0})
    weight_cycle = F.lit([float(weight) for weight in weights])
    ordered = with_row_number(sources, [F.asc_nulls_last("source")], "position")
    return ordered.withColumn(
        "weight", weight_cycle[(F.col("position") - 1) % len(weights)]
    )


def _tokens_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute tokens per unit weight by water-filling, redistributing capped sources' excess.

    The loop terminates because every iteration but the last caps at least one more source.
    """
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= F.col("ceiling")
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("ceiling")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget * total_tokens - capped_tokens) / uncapped_weight)
            <= level
        ):
            return level
        level = next_level
