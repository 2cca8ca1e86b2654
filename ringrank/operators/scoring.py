"""Compute scores, score classes and per-client phone rankings from pair metrics.

The entry points increase in cost, so each job can use the cheapest one that meets its needs:
`get_best_pairs` is a single aggregation, `score_pairs` scores every pair, `get_top_pairs` also
selects the top N, and `rank_pairs` ranks all pairs.

Common parameters are `keys`, the columns that identify a client (prefixed with a date or channel
when one table holds several sets of scores), and `keep`, additional columns to pass through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringrank.functions import formula
from ringrank.functions.columns import named_exprs
from ringrank.functions.rates import RateEstimator, plain_rate
from ringrank.operators.groups import GroupedRows, aggregate_columns
from ringrank.operators.lookups import with_join_hint
from ringrank.operators.metrics import (
    CLIENT_KEYS,
    CLIENT_METRICS,
    PAIR_KEYS,
    PHONE_METRICS,
    client_totals,
)
from ringrank.settings import Settings, decimal_product
from ringrank.sources.scratch import materialize

# The only pair metrics required for scoring and ranking.
SCORE_INPUTS = (
    "attempts_phone",
    "answered_phone",
    "days_since_last_phone",
    "attempts_30d_phone",
)

SCORE_OUTPUTS = ("score_phone", "score_client", "score_final", "score_class")

SCORED_COLUMNS = (
    *("client_id", "client_code", "phone", "phone_rank", "is_best_phone"),
    *PHONE_METRICS,
    *CLIENT_METRICS,
    *SCORE_OUTPUTS,
)

# Sort keys for ranking a client's phones, in priority order; smaller is better.
# The client score is omitted because it is the same for all of a client's phones.
RANK_CRITERIA = (
    "-score_phone",
    "-answer_rate_phone",
    "attempts_30d_phone",
    "-days_since_last_phone",
    "-attempts_phone",
)


def rank_order() -> list[Column]:
    """Return the best-first sort order. Ties break on phone, nulls first; pairs without history sort last."""
    return [
        *(F.expr(key).asc_nulls_last() for key in RANK_CRITERIA),
        F.col("phone").asc_nulls_first(),
    ]


def rank_key() -> Column:
    """Return a sort key that is smallest for a client's best phone, or null for a pair without history."""
    return F.expr(
        f"if(score_phone IS NULL, NULL, struct({', '.join(RANK_CRITERIA)}, phone))"
    )


def queue_order() -> list[Column | str]:
    """Return the sort order across all clients, highest score first.

    Many pairs have identical scores. The tie-breakers make the order deterministic and avoid skew
    by letting the sort split those rows across partitions.
    """
    return [F.desc("score_final"), "client_id", "phone_rank"]


def sort_by_queue_order(ranked_df: DataFrame) -> DataFrame:
    """Sort ranked pairs by `queue_order`."""
    return ranked_df.orderBy(*queue_order())


def with_layer_score(
    df: DataFrame, layer: str, settings: Settings, rate: RateEstimator = plain_rate
) -> DataFrame:
    """Add a layer's answer rate and score. `df` must contain that layer's totals."""
    answer_rate = rate(F.col(f"answered_{layer}"), F.col(f"attempts_{layer}"))
    with_rate_df = df.withColumn(f"answer_rate_{layer}", answer_rate)
    return with_rate_df.withColumn(
        f"score_{layer}", formula.layer_score(layer, settings)
    )


def with_final_score(df: DataFrame, settings: Settings) -> DataFrame:
    """Add `score_final` and `score_class`. `df` must contain both layer scores."""
    scored_df = df.withColumn("score_final", formula.final_score(settings))
    return scored_df.withColumn("score_class", formula.score_class(settings))


def score_phone_layer(
    pairs_df: DataFrame,
    settings: Settings,
    keys: Sequence[str] = CLIENT_KEYS,
    keep: Sequence[str] = (),
    rate: RateEstimator = plain_rate,
) -> DataFrame:
    """Select the columns needed downstream and add each pair's phone-layer score."""
    columns = dict.fromkeys([*keys, "phone", *SCORE_INPUTS, *keep])
    return with_layer_score(pairs_df.selectExpr(*columns), "phone", settings, rate)


def group_by_client(
    pairs_df: DataFrame, keys: Sequence[str] = CLIENT_KEYS
) -> GroupedRows:
    """Group pairs by client, materializing them first so the call log is scanned only once."""
    return GroupedRows.of(materialize(pairs_df), keys)


def _rank_within_client(client_groups: GroupedRows) -> GroupedRows:
    return (
        client_groups.ordered_by(*rank_order())
        .with_position("phone_rank")
        .map(lambda df: df.withColumn("phone_rank", F.col("phone_rank").cast("int")))
    )


def with_client_scores(
    df: DataFrame, settings: Settings, rate: RateEstimator = plain_rate
) -> DataFrame:
    """Add the client score, final score and class. `df` must contain phone scores and client totals."""
    return with_final_score(with_layer_score(df, "client", settings, rate), settings)


def score_pairs(
    pairs_df: DataFrame,
    settings: Settings,
    keys: Sequence[str] = CLIENT_KEYS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return every pair with its client metrics, all three scores, score class and `is_best`.

    The best pair is found with a per-client minimum, so no ranking is needed.
    """
    phones_df = score_phone_layer(pairs_df, settings, keys, keep)
    aggs = {**client_totals(phones_df.columns), "best_key": (F.min, rank_key())}
    scored_df = with_client_scores(
        group_by_client(phones_df, keys).with_totals(**aggs).rows(), settings
    )
    return scored_df.withColumn("is_best", rank_key() == F.col("best_key")).drop(
        "best_key"
    )


def rank_pairs(
    pairs_df: DataFrame,
    settings: Settings,
    keys: Sequence[str] = CLIENT_KEYS,
    keep: Sequence[str] = (),
    rate: RateEstimator = plain_rate,
    register: DataFrame | None = None,
) -> DataFrame:
    """Score every pair and add `phone_rank`, plus `client_code` if `register` is given."""
    phones_df = score_phone_layer(pairs_df, settings, keys, keep, rate)
    groups = _rank_within_client(group_by_client(phones_df, keys)).with_totals(
        **client_totals(phones_df.columns)
    )
    if register is not None:
        groups = groups.with_lookup(with_join_hint(register))
    return with_client_scores(groups.rows(), settings, rate)


def get_top_pairs(
    pairs_df: DataFrame, settings: Settings, top_n: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each client's `top_n` pairs, scored and ranked. Client metrics cover all of its pairs."""
    if top_n < 1:
        raise ValueError(f"top_n must be at least 1, got {top_n}")
    phones_df = score_phone_layer(pairs_df, settings, keep=keep)
    aggs = client_totals(phones_df.columns)

    def rank_and_filter(df: DataFrame) -> DataFrame:
        # Rank first: the totals can reuse the ranking's sort, but not vice versa.
        ranked_df = (
            _rank_within_client(GroupedRows(CLIENT_KEYS, df)).with_totals(**aggs).rows()
        )
        return ranked_df.filter(F.col("phone_rank") <= top_n)

    def limit_before_shuffle(df: DataFrame) -> DataFrame:
        skewed_groups = GroupedRows(CLIENT_KEYS, ordinary=None, crowded=df).with_totals(
            **aggs
        )
        return skewed_groups.first(top_n, rank_order(), "phone_rank").rows()

    top_df = (
        group_by_client(phones_df).branch(rank_and_filter, limit_before_shuffle).rows()
    )
    return with_client_scores(
        top_df.select(*phones_df.columns, *aggs, "phone_rank"), settings
    )


def get_best_pairs(
    pairs_df: DataFrame,
    settings: Settings,
    keys: Sequence[str] = CLIENT_KEYS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each client's best pair with its scores. Each task shuffles at most one row per client."""
    phones_df = score_phone_layer(pairs_df, settings, keys, keep)
    pair_struct = F.expr(
        f"struct({', '.join(name for name in phones_df.columns if name not in keys)})"
    )
    aggs = client_totals(phones_df.columns)
    clients_df = phones_df.groupBy(*keys).agg(
        F.min_by(pair_struct, rank_key()).alias("best"), *aggregate_columns(aggs)
    )
    best_df = clients_df.selectExpr(*keys, "best.*", "1 AS phone_rank", *aggs)
    return with_client_scores(best_df, settings)


def get_top_two_phones(pairs_df: DataFrame, settings: Settings) -> DataFrame:
    """Return `phone_1`, `phone_2` and their phone scores for each client with multiple phones."""
    rank = F.row_number().over(Window.partitionBy(*CLIENT_KEYS).orderBy(*rank_order()))
    # Spark pushes the rank limit below the shuffle, so each task shuffles at most two rows per client.
    top_two_df = (
        score_phone_layer(pairs_df, settings)
        .withColumn("rank", rank)
        .filter("rank <= 2")
    )
    pivot_exprs = {
        f"{column}_{position}": f"max({column}) FILTER (WHERE rank = {position})"
        for column in ("phone", "score_phone")
        for position in (1, 2)
    }
    return (
        top_two_df.groupBy(*CLIENT_KEYS)
        .agg(*named_exprs(**pivot_exprs))
        .filter("score_phone_2 IS NOT NULL")
    )


def with_client_code(df: DataFrame, register: DataFrame) -> DataFrame:
    """Left join `client_code` (null if unregistered). Intended for tables with few rows per client."""
    return df.join(with_join_hint(register), "client_id", "left")


def with_best_phone_flag(ranked_df: DataFrame) -> DataFrame:
    """Add `is_best_phone`: 1 for the top-ranked phone, otherwise 0."""
    return ranked_df.withColumn("is_best_phone", F.expr("if(phone_rank = 1, 1, 0)"))


def select_scored_columns(ranked_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the scored table's 30 columns in schema order, followed by `extra_columns`."""
    return with_best_phone_flag(ranked_df).selectExpr(*SCORED_COLUMNS, *extra_columns)


def build_scored_table(
    metrics_df: DataFrame, register: DataFrame, settings: Settings
) -> DataFrame:
    """Build the full scored table from pair metrics."""
    return select_scored_columns(
        rank_pairs(metrics_df, settings, keep=PHONE_METRICS, register=register)
    )


def rank_pairs_with_ties(pairs_df: DataFrame, settings: Settings) -> DataFrame:
    """Return each pair's unique `phone_rank` and a `shared_rank` that is equal for tied phones."""
    ranked_groups = _rank_within_client(
        group_by_client(score_phone_layer(pairs_df, settings))
    )
    tie_keys = [*CLIENT_KEYS, *(key.lstrip("-") for key in RANK_CRITERIA)]
    min_rank_agg = {"shared_rank": (F.min, "phone_rank")}
    shared_rank_groups = ranked_groups.branch(
        ordinary=lambda df: GroupedRows(tuple(tie_keys), df)
        .with_totals(**min_rank_agg)
        .rows(),
        crowded=lambda df: GroupedRows.of(df, tie_keys)
        .with_totals(**min_rank_agg)
        .rows(),
    )
    ranks_df = shared_rank_groups.rows().select(
        *PAIR_KEYS, "score_phone", "phone_rank", "shared_rank"
    )
    return with_best_phone_flag(ranks_df)


def compute_score_contributions(scored_df: DataFrame, settings: Settings) -> DataFrame:
    """Break down each pair's score into the points contributed by its six factors."""
    weights = settings.weights.effective()
    contributions = [
        (factor * decimal_product(weights[name], 100)).alias(f"points_{name}")
        for name, factor in formula.factors(settings).items()
    ]
    return scored_df.select(*PAIR_KEYS, *contributions, "score_final")
