"""Multichannel scoring for chat templates, SMS and voice."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringrank.functions.columns import named_exprs
from ringrank.operators.metrics import pair_totals
from ringrank.operators.outcomes import filter_calls_in_scope
from ringrank.operators.scoring import rank_key
from ringrank.settings import Settings, get_class_label

MESSAGE_CHANNELS = ("hsm", "sms")

# Delivery statuses for which a message counts as answered.
SEEN_STATUSES = ("read", "replied")

CHANNEL_CLIENT_KEYS = ("channel", "client_id")


def _trim_and_lowercase(column: str) -> Column:
    return F.translate(F.trim(column), ascii_uppercase, ascii_lowercase)


def channel_pairs(
    outcomes: DataFrame, messages: DataFrame, settings: Settings
) -> DataFrame:
    """Compute pair totals per channel, counting each deduplicated message as one attempt."""
    message_attempts = messages.select(
        "message_id",
        "client_id",
        "phone",
        F.col("sent_ts").alias("call_ts"),
        _trim_and_lowercase("channel").alias("channel"),
        _trim_and_lowercase("delivery_status")
        .isin(*SEEN_STATUSES)
        .cast("int")
        .alias("connected"),
        F.lit(1).cast("long").alias("code_rows"),
    ).filter(F.col("channel").isin(*MESSAGE_CHANNELS))
    attempts = outcomes.withColumn("channel", F.lit("voice")).unionByName(
        filter_calls_in_scope(message_attempts.distinct(), settings),
        allowMissingColumns=True,
    )
    return pair_totals(attempts, settings, keys=[*CHANNEL_CLIENT_KEYS, "phone"])


def message_alternatives(scored: DataFrame, voice_class: str) -> DataFrame:
    """Return the best messaging option for clients whose best voice number is in `voice_class`."""
    best_option_exprs = named_exprs(
        voice="""min_by(struct(phone, score_final, score_class), rank_key)
            FILTER (WHERE channel = 'voice')""",
        alt="""min_by(struct(channel, phone, score_final), struct(-score_final, channel, rank_key))
            FILTER (WHERE channel <> 'voice' AND phone <> '')""",
    )
    return (
        scored.withColumn("rank_key", rank_key())
        .groupBy("client_id")
        .agg(*best_option_exprs)
        .filter(F.col("voice.score_class") == get_class_label(voice_class))
        .selectExpr(
            "client_id",
            "voice.phone AS voice_phone",
            "voice.score_final AS voice_score",
            "alt.channel AS alt_channel",
            "alt.phone AS alt_phone",
            "alt.score_final AS alt_score",
            "(alt.score_final > voice.score_final) IS TRUE AS use_alternative",
        )
    )
