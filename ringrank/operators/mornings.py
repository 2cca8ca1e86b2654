"""Point-in-time scores for each call's phone number, as of the start of the call date.

This is equivalent to a daily snapshot computed only where a call occurred. Same-day and later
calls are excluded, which prevents data leakage in backtests and model training.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringrank.functions import bands
from ringrank.functions.clock import epoch_day
from ringrank.functions.columns import named_exprs, sum_columns
from ringrank.operators.groups import GroupedRows
from ringrank.operators.lookups import salted_join
from ringrank.operators.metrics import CLIENT_KEYS, PAIR_KEYS
from ringrank.operators.outcomes import filter_known_clients
from ringrank.operators.scoring import with_client_scores, with_layer_score
from ringrank.operators.tasks import repartition_by_keys, repartition_evenly
from ringrank.settings import LAYERS, Settings
from ringrank.sources.scratch import materialize

_LAYER_KEYS = {"client": CLIENT_KEYS, "phone": PAIR_KEYS}
_COUNTS = ("tries", "answers")


def compute_start_of_day_scores(outcomes: DataFrame, settings: Settings) -> DataFrame:
    """Return known clients' calls with each layer's history and scores; null without history.

    Calls of non-skewed clients need one shuffle and no join. Calls of skewed clients are
    pre-aggregated by day, limiting each window partition to one row per calendar day, and then
    joined back to their history with hot days salted. Both paths bound the number of calls per
    output partition, because models hold their partitions in memory during training.
    """

    def add_history_by_window(calls: DataFrame) -> DataFrame:
        calls = repartition_by_keys(calls, CLIENT_KEYS)
        for layer, keys in _LAYER_KEYS.items():
            calls = _with_history(calls, layer, keys, settings)
        return calls

    def add_history_by_salted_join(calls: DataFrame) -> DataFrame:
        calls = joined = materialize(calls)
        daily_pairs = materialize(
            calls.groupBy(*PAIR_KEYS, "day").agg(*sum_columns(*_COUNTS))
        )
        daily_clients = daily_pairs.groupBy(*CLIENT_KEYS, "day").agg(
            *sum_columns(*_COUNTS)
        )
        for (layer, keys), daily_totals in zip(
            _LAYER_KEYS.items(), (daily_clients, daily_pairs)
        ):
            history = _with_history(daily_totals, layer, keys, settings).drop(*_COUNTS)
            joined = salted_join(
                joined, history, [*keys, "day"], "left", calls.columns, like=calls
            )
        return repartition_evenly(joined, calls.count())

    calls = filter_known_clients(outcomes).withColumns(
        {
            "day": epoch_day("call_ts"),
            "tries": F.col("code_rows"),
            "answers": F.expr("if(is_answered, code_rows, 0)"),
        }
    )
    enriched = (
        GroupedRows.of(calls, CLIENT_KEYS)
        .branch(add_history_by_window, add_history_by_salted_join)
        .rows()
        .drop("day", *_COUNTS)
    )
    return with_client_scores(with_layer_score(enriched, "phone", settings), settings)


def _with_history(
    df: DataFrame, layer: str, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Add a layer's running totals over prior days. Rows may be single calls or daily totals."""
    day_window = Window.partitionBy(*keys).orderBy("day")
    prior_frame = day_window.rangeBetween(Window.unboundedPreceding, -1)
    # Expanding frames are summed in a single pass, whereas a sliding frame is recomputed as it moves.
    expired_frame = day_window.rangeBetween(
        Window.unboundedPreceding, -settings.window_days - 1
    )
    attempts = F.sum("tries").over(prior_frame)
    return df.withColumns(
        {
            f"attempts_{layer}": attempts,
            f"answered_{layer}": F.sum("answers").over(prior_frame),
            f"days_since_last_{layer}": F.col("day") - F.max("day").over(prior_frame),
            f"attempts_30d_{layer}": attempts
            - F.coalesce(F.sum("tries").over(expired_frame), F.lit(0)),
        }
    )


def response_by_band(start_of_day_scores: DataFrame, settings: Settings) -> DataFrame:
    """Compute answer rate and lift per layer, recency (rest) band and fatigue (pressure) band."""
    layer_bands = [
        F.struct(
            F.lit(layer).alias("layer"),
            bands.rest_band(layer, settings).alias("rest_band"),
            bands.pressure_band(layer, settings).alias("pressure_band"),
        )
        for layer in LAYERS
    ]
    layer_window = Window.partitionBy("layer")
    layer_rate = F.sum("answered").over(layer_window) / F.sum("calls").over(
        layer_window
    )
    return (
        start_of_day_scores.select("is_answered", F.inline(F.array(*layer_bands)))
        .filter("rest_band IS NOT NULL")
        .groupBy("layer", "rest_band", "pressure_band")
        .agg(*named_exprs(calls="count(1)", answered="count_if(is_answered)"))
        .withColumn("answer_rate", F.expr("answered / calls"))
        .withColumn("lift", F.try_divide("answer_rate", layer_rate))
    )
