"""Daily rollup of calls per pair, used to compute scores without scanning the full call log."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringrank.functions.clock import is_on_dates
from ringrank.functions.columns import named_exprs
from ringrank.operators.metrics import (
    PAIR_KEYS,
    TOTALS,
    cell_totals,
    metrics_from_cells,
)
from ringrank.operators.outcomes import filter_known_clients
from ringrank.settings import Settings
from ringrank.sources.schemas import CALL_COLUMNS

# Maps the totals that don't depend on `as_of` to their rollup column names.
_DAILY_COLUMN_MAP = {
    name: name.removesuffix("_phone") for name in TOTALS if "30d" not in name
}
_CHECKSUM_EXPR = (
    f"bit_xor(xxhash64({', '.join(f'xxhash64({name})' for name in CALL_COLUMNS)}))"
)


def aggregate_daily_pairs(outcomes: DataFrame) -> DataFrame:
    """Aggregate calls by date and pair. ID arrays are bounded by a day's campaigns and mailings."""
    agg_exprs = named_exprs(
        **{daily_name: TOTALS[name] for name, daily_name in _DAILY_COLUMN_MAP.items()},
        campaign_ids="sort_array(collect_set(campaign_id))",
        mailing_ids="sort_array(collect_set(mailing_id))",
        checksum=_CHECKSUM_EXPR,
    )
    return (
        filter_known_clients(outcomes)
        .groupBy(F.to_date("call_ts").alias("call_date"), *PAIR_KEYS)
        .agg(*agg_exprs)
    )


def find_stale_dates(daily_pairs: DataFrame, outcomes: DataFrame) -> set[date]:
    """Return the call dates in `outcomes` whose checksum is missing or different in the rollup."""
    log_checksums = (
        filter_known_clients(outcomes)
        .groupBy(F.to_date("call_ts"))
        .agg(F.expr(_CHECKSUM_EXPR))
    )
    rollup_checksums = dict(
        daily_pairs.groupBy("call_date").agg(F.bit_xor("checksum")).collect()
    )
    return {
        day
        for day, checksum in log_checksums.collect()
        if rollup_checksums.get(day) != checksum
    }


def merge_daily_rollups(daily_pairs: DataFrame) -> DataFrame:
    """Merge `aggregate_daily_pairs` rows into one row per pair, keeping the latest call date."""
    merge_templates = dict.fromkeys(_DAILY_COLUMN_MAP.values(), "sum({})") | {
        "call_date": "max({})",
        "first_call_ts": "min({})",
        "last_call_ts": "max({})",
        "campaign_ids": "array_distinct(flatten(collect_set({})))",
        "mailing_ids": "array_distinct(flatten(collect_set({})))",
        "checksum": "bit_xor({})",
    }
    return daily_pairs.groupBy(*PAIR_KEYS).agg(
        *named_exprs(
            **{n: template.format(n) for n, template in merge_templates.items()}
        )
    )


def get_boundary_dates(settings: Settings) -> set[date]:
    """Return the scope and fatigue window start dates, the only dates where time of day matters."""
    return {settings.since.date(), (settings.as_of - settings.window).date()}


def compute_metrics_from_rollup(
    daily_pairs: DataFrame,
    outcomes: DataFrame,
    log_dates: Collection[date],
    settings: Settings,
) -> DataFrame:
    """Compute `pair_metrics` from `outcomes` on `log_dates` and the daily rollup of other dates."""
    is_recent = (F.col("call_date") > (settings.as_of - settings.window).date()).cast(
        "int"
    )
    # Keep a day's totals on its first exploded row only; the other rows just feed the distinct counts.
    rollup_cells = (
        daily_pairs.selectExpr(
            "*",
            "posexplode_outer(arrays_zip(campaign_ids, mailing_ids)) AS (place, ids)",
        )
        .selectExpr(
            *(*PAIR_KEYS, "call_date"),
            "ids.campaign_ids AS campaign_id",
            "ids.mailing_ids AS mailing_id",
            *(
                f"if(place > 0, NULL, {daily_name}) AS {name}"
                for name, daily_name in _DAILY_COLUMN_MAP.items()
            ),
        )
        .withColumn("attempts_30d_phone", F.col("attempts_phone") * is_recent)
        .withColumn("answered_30d_phone", F.col("answered_phone") * is_recent)
        .drop("call_date")
    )
    log_cells = cell_totals(outcomes.filter(is_on_dates("call_ts", log_dates)))
    return metrics_from_cells(rollup_cells.unionByName(log_cells), settings)
