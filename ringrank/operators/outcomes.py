"""Call outcome classification: not answered, third-party contact or right-party contact (RPC)."""

from collections import Counter, defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringrank.functions.clock import timestamp_ntz_lit
from ringrank.functions.joins import join_null_safe
from ringrank.functions.phones import trim_phone
from ringrank.operators.lookups import lookup
from ringrank.settings import Settings
from ringrank.sources.scratch import materialize

# Up to this many configured codes are inlined in the query plan to avoid a join on the call log.
MAX_INLINE_CODES = 10_000

# Unweighted aggregates that count each call once.
FUNNEL_COUNTS = {
    "calls": "count(1)",
    "answered": "count_if(is_answered)",
    "rpc": "count_if(is_rpc)",
}


def filter_calls_in_scope(calls: DataFrame, settings: Settings) -> DataFrame:
    """Return calls from `since` on, with trimmed phones and `is_answered` and `is_recent` flags.

    There is no upper bound: a call timestamped after `as_of` is included and flagged as recent.
    """
    return calls.filter(
        F.col("call_ts") >= timestamp_ntz_lit(settings.since)
    ).withColumns(
        {
            "phone": trim_phone("phone"),
            "is_answered": F.expr("connected <=> 1"),
            "is_recent": F.col("call_ts")
            >= timestamp_ntz_lit(settings.as_of - settings.window),
        }
    )


def filter_known_clients(calls: DataFrame) -> DataFrame:
    """Drop calls with a null `client_id`, which can't be scored."""
    return calls.filter("client_id IS NOT NULL")


def codes_fingerprint(aux_config: DataFrame, settings: Settings) -> str:
    """Return a fingerprint that changes whenever call classification or weighting would change."""
    codes = aux_config.filter(F.col("field_id") == settings.right_party_field)
    checksum = "sum(CAST(xxhash64(record_id) AS DECIMAL(38))) FILTER (WHERE record_id IS NOT NULL)"
    return f"{codes.selectExpr(checksum).first()[0]}, repeats {settings.count_repeated_codes}"


def with_rpc_code_matches(
    calls: DataFrame, aux_config: DataFrame, settings: Settings
) -> DataFrame:
    """Add `code_matches`, the number of config rows that mark the call's code as an RPC."""
    codes = aux_config.filter(F.col("field_id") == settings.right_party_field)
    codes = codes.filter("record_id IS NOT NULL").selectExpr(
        "record_id AS process_type_id"
    )
    collected_codes = codes.take(MAX_INLINE_CODES + 1)
    if len(collected_codes) > MAX_INLINE_CODES:
        code_counts = codes.groupBy("process_type_id").agg(
            F.expr("count(1) AS code_matches")
        )
        # A streaming DataFrame can't be sampled to detect skewed join keys.
        join_func = join_null_safe if calls.isStreaming else lookup
        joined = join_func(calls, materialize(code_counts), ["process_type_id"], "left")
        return joined.fillna({"code_matches": 0})
    codes_by_count = defaultdict(list)
    for code, count in sorted(
        Counter(row.process_type_id for row in collected_codes).items()
    ):
        codes_by_count[count].append(str(code))
    match_count = F.lit(0).cast("long")
    for count, code_literals in codes_by_count.items():
        is_match = F.expr(f"process_type_id IN ({', '.join(code_literals)})")
        match_count = F.when(is_match, count).otherwise(match_count)
    return calls.withColumn("code_matches", match_count)


def classify_calls(
    calls: DataFrame, aux_config: DataFrame, settings: Settings
) -> DataFrame:
    """Return in-scope calls with `outcome`, `is_rpc` and `code_rows` (the call's scoring weight).

    `calls` may be a streaming DataFrame.
    """
    matched = with_rpc_code_matches(
        filter_calls_in_scope(calls, settings), aux_config, settings
    )
    weight = "greatest(code_matches, 1L)" if settings.count_repeated_codes else "1L"
    return matched.selectExpr(
        "* EXCEPT (code_matches)",
        "is_answered AND code_matches > 0 AS is_rpc",
        """CASE WHEN NOT is_answered THEN 'not_answered'
                WHEN code_matches > 0 THEN 'right_party'
                ELSE 'third_party' END AS outcome""",
        f"{weight} AS code_rows",
    )
