"""Reports on scored pairs: score classes, bands, and shared or unproductive phone numbers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringrank.functions import bands
from ringrank.functions.clock import timestamp_ntz_lit
from ringrank.functions.columns import named_exprs
from ringrank.functions.joins import join_null_safe
from ringrank.operators.lookups import lookup
from ringrank.operators.metrics import (
    PAIR_KEYS,
    client_totals,
    pair_totals,
    roll_up_clients,
)
from ringrank.operators.outcomes import filter_known_clients
from ringrank.operators.scoring import (
    group_by_client,
    score_phone_layer,
    score_pairs,
    with_client_scores,
)
from ringrank.settings import SCORE_CLASSES, LAYERS, MIN_STABLE_ATTEMPTS, Settings
from ringrank.sources.scratch import materialize
from ringrank.sources.tables import create_small_df

# Color and recommended action for score classes A to E.
CLASS_ADVICE = (
    ("green", "dial_first"),
    ("yellow", "queue_with_priority"),
    ("orange", "consider_other_channel"),
    ("red", "only_if_queue_empty"),
    ("black", "consider_exclusion"),
)


def summarize_classes(pairs: DataFrame, settings: Settings) -> DataFrame:
    """Return the size, mean score and advice for all five score classes, including empty ones."""
    advice = create_small_df(
        pairs.sparkSession,
        [(label, *entry) for label, entry in zip(SCORE_CLASSES, CLASS_ADVICE)],
        "score_class string, color string, advice string",
    )
    class_stats = (
        score_pairs(pairs, settings)
        .groupBy("score_class")
        .agg(
            *named_exprs(
                pairs="count(1)",
                best_phones="count_if(is_best)",
                mean_score="avg(score_final)",
            )
        )
    )
    # The unpartitioned window is safe because the result has only five rows.
    share = F.try_divide("pairs", F.sum("pairs").over(Window.partitionBy()))
    return (
        advice.join(class_stats, "score_class", "left")
        .fillna(0, ["pairs", "best_phones"])
        .select(
            *advice.columns,
            "pairs",
            "best_phones",
            share.alias("pair_share"),
            "mean_score",
        )
    )


def assign_quality_bands(pairs: DataFrame) -> DataFrame:
    """Return each pair's exposure, answer rate, RPC rate and talk time bands."""
    return pairs.select(
        *PAIR_KEYS,
        bands.exposure_band().alias("exposure_band"),
        bands.answer_band().alias("answer_band"),
        bands.rpc_band().alias("rpc_band"),
        bands.duration_band().alias("duration_band"),
        (F.col("attempts_phone") < MIN_STABLE_ATTEMPTS).alias("unstable"),
    )


def assign_recency_fatigue_bands(scored: DataFrame, settings: Settings) -> DataFrame:
    """Return the recency (rest) and fatigue (pressure) bands for each pair and its client."""
    band_columns = []
    for layer in LAYERS:
        band_columns.append(bands.rest_band(layer, settings).alias(f"rest_{layer}"))
        band_columns.append(
            bands.pressure_band(layer, settings).alias(f"pressure_{layer}")
        )
    return scored.select(*PAIR_KEYS, *band_columns)


def build_client_profiles(pairs: DataFrame, client_registry: DataFrame) -> DataFrame:
    """Classify each client by call-answering behavior."""
    return (
        roll_up_clients(pairs)
        .join(client_registry, "client_id", "left")
        .select(
            *(
                "client_id",
                "client_code",
                "attempts_client",
                "phones_client",
                "answer_rate_client",
            ),
            bands.classify_client_profile().alias("profile"),
        )
    )


def find_shared_phones(pairs: DataFrame, settings: Settings) -> DataFrame:
    """Return phone numbers dialed for at least two clients, with their most likely owner."""
    return (
        score_pairs(pairs, settings, keep=["rpc_phone"])
        .filter("phone <> ''")
        .groupBy("phone")
        .agg(
            *named_exprs(
                clients="count(1)",
                attempts="sum(attempts_phone)",
                answered="sum(answered_phone)",
                rpc="sum(rpc_phone)",
                best_for_clients="count_if(is_best)",
                likely_owner_id="""min_by(client_id, struct(-rpc_phone, client_id))
                    FILTER (WHERE rpc_phone > 0)""",
            )
        )
        .filter("clients >= 2")
    )


def find_unproductive_phones(outcomes: DataFrame, settings: Settings) -> DataFrame:
    """Return pairs with enough attempts and a critical answer rate or the lowest score class."""
    extra_aggs = {
        "calls": "count(1)",
        "last_answer_ts": "max(call_ts) FILTER (WHERE is_answered)",
    }
    phone_scores = score_phone_layer(
        pair_totals(outcomes, settings, **extra_aggs), settings, keep=list(extra_aggs)
    )
    is_critical = bands.answer_band() == "critical"
    is_lowest_class = F.col("score_class") == SCORE_CLASSES[-1]
    reason = F.when(
        F.col("attempts_phone") >= MIN_STABLE_ATTEMPTS,
        F.when(is_critical & is_lowest_class, "both")
        .when(is_critical, "critical_rate")
        .when(is_lowest_class, "class_e"),
    )
    columns = [
        *PAIR_KEYS,
        "reason",
        "attempts_phone",
        "answer_rate_phone",
        "score_final",
    ]
    candidates = materialize(
        group_by_client(phone_scores)
        .with_totals(**client_totals(phone_scores.columns))
        .map(lambda df: with_client_scores(df, settings).withColumn("reason", reason))
        .with_totals(phones_left=(F.sum, F.expr("if(reason IS NULL, 1, 0)")))
        .rows()
        .filter("reason IS NOT NULL")
        .select(*columns, "phones_left", *extra_aggs)
    )
    # Only the few candidates with an answered call need to be joined back to the call log.
    last_answers = candidates.filter("last_answer_ts IS NOT NULL").select(
        *PAIR_KEYS, "last_answer_ts"
    )
    later_calls = (
        lookup(
            filter_known_clients(outcomes),
            last_answers,
            PAIR_KEYS,
            spread_by=["call_id"],
        )
        .filter("call_ts > last_answer_ts")
        .groupBy(*PAIR_KEYS)
        .agg(*named_exprs(later_calls="count(1)"))
    )
    return join_null_safe(candidates, later_calls, PAIR_KEYS, "left").selectExpr(
        *columns,
        "if(last_answer_ts IS NULL, calls, coalesce(later_calls, 0)) AS misses_in_a_row",
        "phones_left",
    )


def find_clients_without_calls(
    calls: DataFrame, client_registry: DataFrame, settings: Settings
) -> DataFrame:
    """Return registered clients with no calls from `since` on, with a summary of earlier calls."""
    history = (
        filter_known_clients(calls)
        .groupBy("client_id")
        .agg(*named_exprs(earlier_calls="count(call_ts)", last_call_ts="max(call_ts)"))
    )
    last_call = F.col("last_call_ts")
    return (
        client_registry.join(history, "client_id", "left")
        .filter(last_call.isNull() | (last_call < timestamp_ntz_lit(settings.since)))
        .fillna({"earlier_calls": 0})
    )
