"""Campaign funnel metrics and audience overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringrank.functions.columns import named_exprs, sum_columns
from ringrank.functions.rates import plain_rate
from ringrank.operators.outcomes import FUNNEL_COUNTS, filter_known_clients
from ringrank.settings import Settings
from ringrank.sources.scratch import materialize


def funnel(outcomes: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Count calls, answers, contacts and exact distinct clients by mailing, campaign and total."""
    id_cols = ["campaign_id", "mailing_id"]
    grouping_sets = [
        [*id_cols, "client_id"],
        ["campaign_id", "client_id"],
        ["client_id"],
    ]
    grain = """CASE WHEN grouping(mailing_id) = 0 THEN 'mailing'
                    WHEN grouping(campaign_id) = 0 THEN 'campaign'
                    ELSE 'total' END"""
    client_counts = named_exprs(
        clients="count(client_id)",
        clients_reached="count(client_id) FILTER (WHERE rpc > 0)",
    )
    return (
        outcomes.groupingSets(grouping_sets, *id_cols, "client_id")
        .agg(*named_exprs(grain=grain, **FUNNEL_COUNTS))
        .groupBy("grain", *id_cols)
        .agg(*sum_columns(*FUNNEL_COUNTS), *client_counts)
        .join(campaigns, "campaign_id", "left")
        .select(
            *(
                "grain",
                *id_cols,
                "campaign_name",
                *FUNNEL_COUNTS,
                "clients",
                "clients_reached",
            ),
            plain_rate(F.col("answered"), F.col("calls")).alias("answer_rate"),
            plain_rate(F.col("rpc"), F.col("answered")).alias("rpc_rate"),
        )
    )


def audience_overlap(outcomes: DataFrame, settings: Settings) -> DataFrame:
    """Count shared clients in the fatigue window for each pair of overlapping campaigns.

    Clients are first aggregated by campaign set, whose size is bounded by the number of
    campaigns. Only the distinct sets are then exploded into campaign pairs, one side at a time,
    so that even the largest set is distributed across tasks.
    """
    campaign_sets = (
        filter_known_clients(outcomes)
        .filter("is_recent")
        .groupBy("client_id")
        .agg(
            F.sort_array(F.collect_set("campaign_id")).alias("mix"),
            (F.sum("code_rows") >= settings.saturation("client")).alias("is_saturated"),
        )
        .groupBy("mix")
        .agg(
            *named_exprs(
                shared_clients="count(1)", saturated_clients="count_if(is_saturated)"
            )
        )
    )
    count_cols = ["shared_clients", "saturated_clients"]
    # Pairing a campaign with itself gives its audience size.
    cooccurrences = materialize(
        campaign_sets.selectExpr("*", "posexplode(mix) AS (place, campaign_a)")
        .groupBy(
            "campaign_a",
            F.expr("slice(mix, place + 1, size(mix) - place)").alias("rest"),
        )
        .agg(*sum_columns(*count_cols))
        .withColumn("campaign_b", F.explode("rest"))
        .groupBy("campaign_a", "campaign_b")
        .agg(*sum_columns(*count_cols))
    )
    overlaps = cooccurrences.filter("campaign_a < campaign_b")
    for side in "ab":
        audiences = cooccurrences.filter("campaign_a = campaign_b").selectExpr(
            f"campaign_{side}", f"shared_clients AS audience_{side}"
        )
        overlaps = overlaps.join(audiences, f"campaign_{side}")
    return overlaps.selectExpr(
        *("campaign_a", "campaign_b", *count_cols),
        "shared_clients / (audience_a + audience_b - shared_clients) AS overlap",
    )
