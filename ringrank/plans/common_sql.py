"""DuckDB SQL fragments shared by the reference queries of several jobs.

The queries favor simplicity over scalability and hard-code the default settings. They share no
code with the jobs they verify.
"""

SINCE = "TIMESTAMP '2026-01-01 00:00:00'"
AS_OF = "TIMESTAMP '2026-07-31 12:00:00'"

CLASS_LABELS = """unnest(['A - Alta Probabilidade', 'B - Boa Probabilidade', 'C - Moderada',
    'D - Baixa', 'E - Muito Baixa'])"""

IS_DIALABLE = (
    "regexp_full_match(phone, '[0-9]{10,11}') AND replace(phone, phone[1], '') <> ''"
)

RANK_ORDER = """score_phone DESC, answer_rate_phone DESC, attempts_30d_phone,
    days_since_last_phone DESC, attempts_phone DESC"""


def score_class_sql(score: str) -> str:
    return f"""CASE WHEN {score} >= 80 THEN 'A - Alta Probabilidade'
        WHEN {score} >= 60 THEN 'B - Boa Probabilidade' WHEN {score} >= 40 THEN 'C - Moderada'
        WHEN {score} >= 20 THEN 'D - Baixa' WHEN {score} < 20 THEN 'E - Muito Baixa' END"""


def recency_lookup_sql(layer: str, values: str) -> str:
    """Return SQL that selects one of four values by recency bucket, most recent first."""
    return _bucket_lookup_sql(values, f"days_since_last_{layer}", (14, 30, 60))


def fatigue_lookup_sql(layer: str, values: str) -> str:
    """Return SQL that selects one of four values by 30-day attempt count bucket, lowest first."""
    return _bucket_lookup_sql(
        values, f"attempts_30d_{layer}", (2, 4, 6) if layer == "phone" else (4, 8, 12)
    )


def _bucket_lookup_sql(values: str, column: str, thresholds: tuple[int, ...]) -> str:
    return f"([{values}])[1 + {' + '.join(f'({column} >= {threshold})::INT' for threshold in thresholds)}]"


def layer_score_sql(layer: str) -> str:
    return f"""0.6e0 * answer_rate_{layer} + {recency_lookup_sql(layer, "0.06e0, 0.1e0, 0.14e0, 0.2e0")}
        + {fatigue_lookup_sql(layer, "0.2e0, 0.12e0, 0.06e0, 0e0")}"""


def recency(layer: str) -> str:
    return recency_lookup_sql(layer, "0.3e0, 0.5e0, 0.7e0, 1e0")


def relief(layer: str) -> str:
    return fatigue_lookup_sql(layer, "1e0, 0.6e0, 0.3e0, 0e0")


def rest_band(layer: str) -> str:
    return recency_lookup_sql(
        layer, "'very_recent', 'recent', 'moderate_rest', 'long_rest'"
    )


def pressure_band(layer: str) -> str:
    return fatigue_lookup_sql(layer, "'none', 'moderate', 'high', 'saturated'")


FINAL_SCORES = f"""(0.7e0 * score_phone + 0.3e0 * score_client) * 100 AS score_final,
    {score_class_sql("score_final")} AS score_class"""

ALL_SCORES = f"""{layer_score_sql("phone")} AS score_phone, {layer_score_sql("client")} AS score_client,
    {FINAL_SCORES}"""

FUNNEL_AGGREGATES = """count(outcome) AS calls, count(*) FILTER (outcome <> 'not_answered') AS answered,
    count(*) FILTER (outcome = 'right_party') AS rpc"""


def outcomes(calls_query: str = "FROM call_log") -> str:
    """Return SQL that selects in-scope calls with their outcome and weight."""
    return f"""
    SELECT call_id, client_id, rtrim(phone, ' ') AS phone, call_ts, connected_secs,
        process_type_id, campaign_id, mailing_id,
        CASE WHEN connected = 1 AND matches > 0 THEN 'right_party'
             WHEN connected = 1 THEN 'third_party' ELSE 'not_answered' END AS outcome,
        coalesce(matches, 1) AS code_rows
    FROM ({calls_query})
    LEFT JOIN (SELECT record_id, count(*) AS matches FROM aux_config WHERE field_id = 2126
               GROUP BY ALL) ON record_id = process_type_id
    WHERE call_ts >= {SINCE}"""


OUTCOMES = outcomes()
CLIENT_CALLS = f"FROM ({OUTCOMES}) WHERE client_id IS NOT NULL"
JULY_CALLS = f"{CLIENT_CALLS} AND call_ts >= '2026-07-01' AND call_ts < '2026-08-01'"


def pairs(outcomes_query: str = OUTCOMES, as_of: str = AS_OF) -> str:
    """Return SQL that aggregates classified calls into pair metrics."""
    return f"""
    SELECT client_id, phone,
        count(*) AS attempts_phone,
        count(*) FILTER (hit) AS answered_phone,
        count(*) FILTER (outcome = 'right_party') AS rpc_phone,
        answered_phone / attempts_phone AS answer_rate_phone,
        rpc_phone / greatest(answered_phone, 1) AS rpc_rate_phone,
        min(call_ts) AS first_call_ts,
        max(call_ts) AS last_call_ts,
        (({as_of})::DATE - last_call_ts::DATE)::INT AS days_since_last_phone,
        count(*) FILTER (recent) AS attempts_30d_phone,
        count(*) FILTER (recent AND hit) AS answered_30d_phone,
        count(DISTINCT campaign_id) AS distinct_campaigns,
        count(DISTINCT mailing_id) AS distinct_mailings,
        coalesce(trunc(avg(connected_secs) FILTER (hit)), 0)::BIGINT AS avg_connected_secs_phone
    FROM (SELECT *, unnest(range(code_rows)) AS repeat, outcome <> 'not_answered' AS hit,
              call_ts >= {as_of} - INTERVAL 30 DAY AS recent
          FROM ({outcomes_query}) WHERE client_id IS NOT NULL)
    GROUP BY client_id, phone"""


PAIRS = pairs()


def client_metrics_sql(pairs_query: str = PAIRS) -> str:
    """Return SQL that adds client-level metrics to pair metrics."""
    return f"""
    SELECT *,
        sum(attempts_phone) OVER client::BIGINT AS attempts_client,
        sum(answered_phone) OVER client::BIGINT AS answered_client,
        sum(rpc_phone) OVER client::BIGINT AS rpc_client,
        answered_client / attempts_client AS answer_rate_client,
        min(days_since_last_phone) OVER client AS days_since_last_client,
        sum(attempts_30d_phone) OVER client::BIGINT AS attempts_30d_client,
        sum(answered_30d_phone) OVER client::BIGINT AS answered_30d_client,
        count(*) OVER client AS phones_client
    FROM ({pairs_query}) WINDOW client AS (PARTITION BY client_id)"""


def ranked_sql(metrics_query: str) -> str:
    """Return SQL that builds the scored table from phone and client metrics."""
    return f"""
    SELECT client_id, client_code, phone,
        row_number() OVER (PARTITION BY client_id ORDER BY {RANK_ORDER}, phone NULLS FIRST)::INT
            AS phone_rank,
        (phone_rank = 1)::INT AS is_best_phone,
        scores.* EXCLUDE (client_id, phone)
    FROM (SELECT *, {ALL_SCORES} FROM ({metrics_query})) scores
    LEFT JOIN client_register USING (client_id)"""


def scored_sql(outcomes_query: str = OUTCOMES, as_of: str = AS_OF) -> str:
    """Return SQL that builds the scored table from classified calls."""
    return ranked_sql(client_metrics_sql(pairs(outcomes_query, as_of)))


SCORED = scored_sql()
BEST_PAIRS = f"FROM ({SCORED}) WHERE phone_rank = 1"


def snapshot_sql(day: str) -> str:
    """Return SQL that builds the scored table as of the start of `day`."""
    return scored_sql(
        f"FROM ({OUTCOMES}) WHERE call_ts < '{day}'", f"TIMESTAMP '{day}'"
    )
