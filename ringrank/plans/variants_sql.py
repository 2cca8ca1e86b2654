"""DuckDB reference queries for the scoring variants."""

from ringrank.plans.common_sql import (
    CLIENT_CALLS,
    OUTCOMES,
    SCORED,
    SINCE,
    fatigue_lookup_sql,
    score_class_sql,
    ranked_sql,
    scored_sql,
    client_metrics_sql,
)

_RATE_COLUMNS = "answer_rate_phone AS rate_phone, answer_rate_client AS rate_client"


def _rescore_sql(rate_template: str) -> str:
    """Build SQL that rescores both layers using a rate template of {k} answers and {n} attempts."""
    rate_exprs = ", ".join(
        f"{rate_template.format(k=f'answered_{layer}', n=f'attempts_{layer}')} AS answer_rate_{layer}"
        for layer in ("phone", "client")
    )
    return f"""
    SELECT client_id, phone, {_RATE_COLUMNS}, score_phone, score_client, score_final, score_class,
        phone_rank
    FROM ({ranked_sql(f"SELECT * REPLACE ({rate_exprs}) FROM ({client_metrics_sql()})")})"""


WILSON_SCORES = _rescore_sql("""if({k} = 0, 0,
    ({k} / {n} + 1.96e0 * 1.96e0 / (2 * {n})
     - 1.96e0 * sqrt({k} / {n} * (1 - {k} / {n}) / {n} + 1.96e0 * 1.96e0 / (4 * {n} * {n})))
    / (1 + 1.96e0 * 1.96e0 / {n}))""")

SMOOTHED_SCORES = _rescore_sql(
    "({k} + 5 * (sum(answered_phone) OVER () / sum(attempts_phone) OVER ())) / ({n} + 5)"
)

_DECAYED_RATES = f"""
    SELECT * REPLACE (answers / evidence AS answer_rate_phone,
        sum(answers) OVER client / sum(evidence) OVER client AS answer_rate_client)
    FROM ({client_metrics_sql()})
    JOIN (SELECT client_id AS id, phone AS number, sum(weight) AS evidence,
              sum(if(outcome = 'not_answered', 0, weight)) AS answers
          FROM (SELECT *, code_rows * pow(0.5, greatest(DATE '2026-07-31' - call_ts::DATE, 0) / 30)
                    AS weight {CLIENT_CALLS})
          GROUP BY ALL) ON id = client_id AND number IS NOT DISTINCT FROM phone
    WINDOW client AS (PARTITION BY client_id)"""

DECAYED_SCORES = f"""
    SELECT client_id, phone, evidence, {_RATE_COLUMNS}, score_phone, score_client, score_final
    FROM ({ranked_sql(_DECAYED_RATES)})"""

EXTENDED_SCORES = f"""
    SELECT client_id, phone, score_final, rpc_rate_phone,
        least(greatest(avg_connected_secs_phone, 0), 60) / 60 AS talk_factor,
        0.8e0 * score_final + 10 * rpc_rate_phone + 10 * talk_factor AS extended_score
    FROM ({SCORED})"""

FORMULA_VERSION_IMPACT = f"""
    SELECT client_id, phone,
        0.7e0 * answer_rate_client + {fatigue_lookup_sql("client", "0.3e0, 0.18e0, 0.09e0, 0e0")}
            AS old_score_client,
        (0.7e0 * score_phone + 0.3e0 * old_score_client) * 100 AS old_score_final,
        {score_class_sql("old_score_final")} AS old_class,
        score_final, score_class,
        CASE WHEN old_class = score_class THEN 'same'
             WHEN score_final > old_score_final THEN 'up' ELSE 'down' END AS class_move
    FROM ({SCORED})"""


def _messages_sql(channel: str) -> str:
    return f"""
    SELECT client_id, rtrim(phone, ' ') AS phone, sent_ts AS call_ts, 1 AS code_rows,
        0 AS connected_secs, campaign_id, 0 AS mailing_id,
        if(lower(trim(delivery_status, ' ')) IN ('read', 'replied'), 'seen', 'not_answered')
            AS outcome
    FROM (SELECT DISTINCT * FROM message_log)
    WHERE lower(trim(channel, ' ')) = '{channel}' AND sent_ts >= {SINCE}"""


CHANNEL_SCORES = " UNION ALL ".join(
    f"""SELECT '{channel}' AS channel, client_id, phone, attempts_phone, answered_phone,
            score_phone, score_client, score_final, score_class, phone_rank
        FROM ({scored_sql(OUTCOMES if channel == "voice" else _messages_sql(channel))})"""
    for channel in ("voice", "hsm", "sms")
)
