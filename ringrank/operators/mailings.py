"""Scores and dial lists for mailings that have been loaded but not yet dialed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringrank.functions.formula import base_score
from ringrank.functions.phones import trim_phone
from ringrank.operators.groups import GroupedRows, with_row_number
from ringrank.operators.metrics import CLIENT_KEYS, PAIR_KEYS, roll_up_clients
from ringrank.operators.queues import build_cutoff_map
from ringrank.operators.scoring import (
    SCORE_OUTPUTS,
    score_phone_layer,
    with_final_score,
    with_layer_score,
)
from ringrank.settings import LAYERS, Settings
from ringrank.sources.scratch import materialize

ENTRY_KEYS = ("mailing_id", "campaign_id", "client_id", "phone")


def score_entries(
    entries: DataFrame, pairs: DataFrame, settings: Settings
) -> DataFrame:
    """Deduplicate and score mailing entries. Layers without call history get the base score."""
    distinct_entries = (
        entries.withColumn("phone", trim_phone("phone"))
        .filter("client_id IS NOT NULL AND phone <> ''")
        .select(*ENTRY_KEYS)
        .distinct()
    )
    phone_scores = materialize(score_phone_layer(pairs, settings))
    client_scores = with_layer_score(roll_up_clients(phone_scores), "client", settings)
    with_phone_score = distinct_entries.join(
        phone_scores.select(*PAIR_KEYS, "score_phone"), list(PAIR_KEYS), "left"
    )
    history = F.expr("""CASE WHEN score_phone IS NOT NULL THEN 'known_phone'
                WHEN score_client IS NOT NULL THEN 'new_phone'
                ELSE 'new_client' END""")
    with_layers = (
        GroupedRows.of(materialize(with_phone_score), CLIENT_KEYS)
        .with_lookup(client_scores.select(*CLIENT_KEYS, "score_client"))
        .rows()
        .withColumn("history", history)
        .fillna({f"score_{layer}": base_score(layer, settings) for layer in LAYERS})
    )
    return with_final_score(with_layers, settings).select(
        *ENTRY_KEYS, "history", *SCORE_OUTPUTS
    )


def dial_lists(
    scored_entries: DataFrame, campaigns: DataFrame, cutoffs: Mapping[str, int]
) -> DataFrame:
    """Build each campaign's dial list from each client's top-scoring entry that meets the cutoff."""
    columns = ["phone", "mailing_id", "score_final", "score_class"]
    best_entry = f"min(struct(-score_final AS merit, {', '.join(columns)})) AS best"
    cutoff = F.try_element_at(build_cutoff_map(cutoffs), "capacity_level")
    eligible = (
        scored_entries.filter(F.col("score_final") >= min(cutoffs.values()))
        .groupBy("campaign_id", "client_id")
        .agg(F.expr(best_entry))
        .select("campaign_id", "client_id", "best.*")
        .join(campaigns.select("campaign_id", cutoff.alias("cutoff")), "campaign_id")
        .filter("score_final >= cutoff")
        .select("campaign_id", "client_id", *columns)
    )
    order = [F.desc("score_final"), "client_id"]
    ranked = with_row_number(eligible, order, "list_position", per=["campaign_id"])
    return ranked.select("campaign_id", "list_position", "client_id", *columns)
