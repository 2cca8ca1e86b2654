"""Dial queues and send lists built from scored and ranked pairs."""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringrank.functions.clock import timestamp_ntz_lit
from ringrank.functions.columns import named_exprs
from ringrank.operators.groups import with_row_number
from ringrank.operators.scoring import get_top_two_phones, queue_order
from ringrank.settings import Settings, get_class_label, decimal_product


def is_in_classes(class_letters: Sequence[str]) -> Column:
    """Return a predicate matching pairs whose score class has one of the given letters."""
    return F.col("score_class").isin(
        [get_class_label(letter) for letter in class_letters]
    )


def build_dialer_feed(top_pairs: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return the clients' top pairs in the given classes, numbered in dialing order."""
    columns = [
        "client_id",
        "client_code",
        "phone",
        "phone_rank",
        "score_final",
        "score_class",
    ]
    eligible = top_pairs.filter(is_in_classes(classes)).select(*columns)
    return with_row_number(eligible, queue_order(), "queue_position").select(
        "queue_position", *columns
    )


def find_large_score_gaps(
    pairs: DataFrame, settings: Settings, min_gap: float
) -> DataFrame:
    """Return clients whose top two phone scores differ by over `min_gap`, largest gap first."""
    return (
        get_top_two_phones(pairs, settings)
        .selectExpr(
            "client_id", "phone_1 AS best_phone", "score_phone_1", "score_phone_2"
        )
        .withColumn("gap", F.expr("score_phone_1 - score_phone_2"))
        .filter(F.col("gap") > min_gap)
        .orderBy(F.desc("gap"), "client_id")
    )


def filter_by_score_gap(ranked_pairs: DataFrame, min_gap: float) -> DataFrame:
    """Return best pairs that outscore the client's second pair by over `min_gap`, adding `gap`."""
    second_scores = ranked_pairs.filter("phone_rank = 2").selectExpr(
        "client_id", "score_phone AS second"
    )
    joined = ranked_pairs.filter("phone_rank = 1").join(second_scores, "client_id")
    return joined.withColumn("gap", F.expr("score_phone - second")).filter(
        F.col("gap") > min_gap
    )


def build_capacity_queues(
    best_pairs: DataFrame, cutoffs: Mapping[str, int], keep: Sequence[str] = ()
) -> DataFrame:
    """Build a numbered queue of best pairs per capacity level, retaining the extra `keep` columns.

    Each queue is a prefix of every queue with a lower cutoff, so row numbers are computed once.
    """
    columns = ["client_id", "phone", "score_final", "score_class", *keep]
    eligible = best_pairs.filter(F.col("score_final") >= min(cutoffs.values())).select(
        *columns
    )
    queue = with_row_number(
        eligible, [F.desc("score_final"), "client_id"], "queue_position"
    )
    levels = F.explode(build_cutoff_map(cutoffs)).alias("capacity_level", "cutoff")
    return queue.select(levels, "queue_position", *columns).filter(
        "score_final >= cutoff"
    )


def build_cutoff_map(cutoffs: Mapping[str, int]) -> Column:
    """Build a map column from capacity level to score cutoff."""
    return F.create_map(*(F.lit(item) for entry in cutoffs.items() for item in entry))


def get_latest_propensity(propensity: DataFrame, settings: Settings) -> DataFrame:
    """Return the latest valid propensity per client and product, breaking ties by highest value."""
    valid_propensity = propensity.filter(
        "client_id IS NOT NULL AND product IS NOT NULL AND propensity BETWEEN 0 AND 1"
    ).filter(F.col("scored_ts") <= timestamp_ntz_lit(settings.as_of))
    return valid_propensity.groupBy("client_id", "product").agg(
        *named_exprs(propensity="max(struct(scored_ts, propensity)).propensity")
    )


def build_send_lists(
    best_pairs: DataFrame,
    propensity: DataFrame,
    contact_weight: float,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rank clients per product by a weighted sum of contact score and `get_latest_propensity`."""
    if not 0 <= contact_weight <= 1:
        raise ValueError(f"contact_weight must lie from 0 to 1, got {contact_weight}")
    propensity_scale = decimal_product(100, 1 - Decimal(str(contact_weight)))
    combined_score = (
        F.col("score_final") * contact_weight + F.col("propensity") * propensity_scale
    )
    columns = [
        "client_id",
        "client_code",
        "phone",
        "score_final",
        "propensity",
        "combined_score",
    ]
    columns += keep
    offers = best_pairs.join(propensity, "client_id").withColumn(
        "combined_score", combined_score
    )
    sort_order = [F.desc("combined_score"), "client_id"]
    send_lists = with_row_number(
        offers.select("product", *columns), sort_order, "send_position", per=["product"]
    )
    return send_lists.select("product", "send_position", *columns)


def diff_best_phone_lists(
    best_by_date: DataFrame, old_date: date, new_date: date, classes: Sequence[str]
) -> DataFrame:
    """Return the per-client changes to the best-phone list between two snapshot dates."""

    def get_snapshot_entry(snapshot_date: date) -> Column:
        return F.max(
            F.when(
                F.col("snapshot_date") == snapshot_date,
                F.struct("phone", "score_class"),
            )
        )

    return (
        best_by_date.filter(is_in_classes(classes))
        .groupBy("client_id")
        .agg(
            get_snapshot_entry(old_date).alias("old"),
            get_snapshot_entry(new_date).alias("new"),
        )
        .selectExpr(
            "client_id",
            """CASE WHEN old IS NULL THEN 'add'
                    WHEN new IS NULL THEN 'remove'
                    WHEN old.phone IS DISTINCT FROM new.phone THEN 'switch_phone'
                    WHEN old.score_class <> new.score_class THEN 'reclass' END AS change_kind""",
            "old.phone AS old_phone",
            "old.score_class AS old_class",
            "new.phone AS new_phone",
            "new.score_class AS new_class",
        )
        .filter("change_kind IS NOT NULL")
    )
