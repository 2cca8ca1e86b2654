"""DuckDB SQL reference queries for the client and phone reports."""

from ringrank.plans.common_sql import (
    BEST_PAIRS,
    CLIENT_CALLS,
    CLASS_LABELS,
    PAIRS,
    SCORED,
    SINCE,
    pressure_band,
    rest_band,
)

CLASS_ACTIONS = f"""
    SELECT score_class, color, advice, count(client_id) AS pairs,
        count(*) FILTER (phone_rank = 1) AS best_phones,
        pairs / nullif(sum(pairs) OVER (), 0) AS pair_share, avg(score_final) AS mean_score
    FROM (SELECT {CLASS_LABELS} AS score_class,
              unnest(['green', 'yellow', 'orange', 'red', 'black']) AS color,
              unnest(['dial_first', 'queue_with_priority', 'consider_other_channel',
                      'only_if_queue_empty', 'consider_exclusion']) AS advice)
    LEFT JOIN ({SCORED}) USING (score_class)
    GROUP BY score_class, color, advice"""

PHONE_QUALITY_BANDS = f"""
    SELECT client_id, phone,
        CASE WHEN attempts_phone <= 5 THEN 'low' WHEN attempts_phone <= 20 THEN 'moderate'
             WHEN attempts_phone <= 50 THEN 'high' ELSE 'overworked' END AS exposure_band,
        CASE WHEN answer_rate_phone < 0.05 THEN 'critical' WHEN answer_rate_phone < 0.2 THEN 'weak'
             WHEN answer_rate_phone <= 0.4 THEN 'good' ELSE 'excellent' END AS answer_band,
        CASE WHEN rpc_rate_phone < 0.2 THEN 'business_or_third_party'
             WHEN rpc_rate_phone < 0.5 THEN 'third_party_risk'
             WHEN rpc_rate_phone <= 0.8 THEN 'shared' ELSE 'personal' END AS rpc_band,
        CASE WHEN avg_connected_secs_phone < 10 THEN 'hang_up'
             WHEN avg_connected_secs_phone < 30 THEN 'brief'
             WHEN avg_connected_secs_phone < 60 THEN 'short'
             ELSE 'substantial' END AS duration_band,
        attempts_phone < 5 AS unstable
    FROM ({PAIRS})"""

REST_PRESSURE_BANDS = f"""
    SELECT client_id, phone,
        {rest_band("phone")} AS rest_phone, {pressure_band("phone")} AS pressure_phone,
        {rest_band("client")} AS rest_client, {pressure_band("client")} AS pressure_client
    FROM ({SCORED})"""

CLIENT_PROFILES = f"""
    SELECT client_id, client_code, attempts_client, phones_client, answer_rate_client,
        CASE WHEN answer_rate_client < 0.05 THEN 'blocker'
             WHEN answer_rate_client < 0.15 THEN 'elusive'
             WHEN answer_rate_client <= 0.35 THEN 'selective' ELSE 'receptive' END AS profile
    {BEST_PAIRS}"""

SHARED_PHONES = f"""
    SELECT phone, count(*) AS clients, sum(attempts_phone)::BIGINT AS attempts,
        sum(answered_phone)::BIGINT AS answered, sum(rpc_phone)::BIGINT AS rpc,
        count(*) FILTER (phone_rank = 1) AS best_for_clients,
        if(rpc > 0, first(client_id ORDER BY rpc_phone DESC, client_id), NULL) AS likely_owner_id
    FROM ({SCORED}) WHERE phone <> '' GROUP BY phone HAVING clients >= 2"""

RETIREMENT_CANDIDATES = f"""
    WITH judged AS (
        SELECT *, CASE WHEN attempts_phone < 5 THEN NULL
                       WHEN answer_rate_phone < 0.05 AND score_final < 20 THEN 'both'
                       WHEN answer_rate_phone < 0.05 THEN 'critical_rate'
                       WHEN score_final < 20 THEN 'class_e' END AS reason
        FROM ({SCORED})),
    misses AS (
        SELECT client_id AS id, phone AS number,
            count(*) FILTER (last_answer IS NULL OR call_ts > last_answer) AS misses_in_a_row
        FROM (SELECT *, max(call_ts) FILTER (outcome <> 'not_answered')
                  OVER (PARTITION BY client_id, phone) AS last_answer {CLIENT_CALLS})
        GROUP BY ALL)
    SELECT client_id, phone, reason, attempts_phone, answer_rate_phone, score_final,
        misses_in_a_row, count(*) FILTER (reason IS NULL) OVER (PARTITION BY id) AS phones_left
    FROM judged JOIN misses ON id = client_id AND number IS NOT DISTINCT FROM phone
    QUALIFY reason IS NOT NULL"""

UNDIALED_CLIENTS = f"""
    SELECT client_id, client_code, count(call_ts) AS earlier_calls, max(call_ts) AS last_call_ts
    FROM client_register LEFT JOIN call_log USING (client_id)
    GROUP BY ALL HAVING count(*) FILTER (call_ts >= {SINCE}) = 0"""
