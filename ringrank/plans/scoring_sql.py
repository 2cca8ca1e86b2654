"""DuckDB SQL reference queries for the scoring jobs."""

from ringrank.plans.common_sql import (
    IS_DIALABLE,
    RANK_ORDER,
    OUTCOMES,
    PAIRS,
    SCORED,
    recency,
    relief,
    scored_sql,
)

CONTACT_SCORES = SCORED

CONTACT_SCORES_SIX_MONTHS = scored_sql(
    f"FROM ({OUTCOMES}) WHERE call_ts >= '2026-01-31 12:00:00'"
)

CONTACT_SCORES_DISTINCT_CODES = scored_sql(
    f"SELECT * REPLACE (1 AS code_rows) FROM ({OUTCOMES})"
)

CONTACT_SCORES_CLEAN_PHONES = scored_sql(f"""
    FROM (SELECT * REPLACE (ltrim(regexp_replace(phone, '[^0-9]', '', 'g'), '0') AS phone)
          FROM ({OUTCOMES}))
    WHERE {IS_DIALABLE}""")

CALL_OUTCOMES = OUTCOMES

PHONE_METRICS = PAIRS

CLIENT_METRICS = f"""
    SELECT DISTINCT client_id, attempts_client, answered_client, rpc_client, answer_rate_client,
        days_since_last_client, attempts_30d_client, answered_30d_client, phones_client
    FROM ({SCORED})"""

SCORE_LAYERS = f"""
    SELECT client_id, phone, score_phone, score_client, score_final, score_class FROM ({SCORED})"""

PHONE_RANKING = f"""
    SELECT client_id, phone, score_phone, phone_rank,
        rank() OVER (PARTITION BY client_id ORDER BY {RANK_ORDER})::INT AS shared_rank,
        is_best_phone
    FROM ({SCORED})"""

SCORE_CONTRIBUTIONS = f"""
    SELECT client_id, phone,
        42 * answer_rate_phone AS points_rate_phone,
        14 * {recency("phone")} AS points_recency_phone,
        14 * {relief("phone")} AS points_relief_phone,
        18 * answer_rate_client AS points_rate_client,
        6 * {recency("client")} AS points_recency_client,
        6 * {relief("client")} AS points_relief_client,
        score_final
    FROM ({SCORED})"""
