"""DuckDB SQL reference queries for the data quality jobs."""

from ringrank.plans.common_sql import AS_OF, CLIENT_CALLS, SCORED

_CHECKS = {
    "unique_pair": (True, "twins = 1"),
    "count_order": (
        True,
        """answered_phone BETWEEN rpc_phone AND attempts_phone
           AND answered_client BETWEEN rpc_client AND attempts_client""",
    ),
    "rate_range": (
        True,
        """least(answer_rate_phone, rpc_rate_phone, answer_rate_client) >= 0
           AND greatest(answer_rate_phone, rpc_rate_phone, answer_rate_client) <= 1""",
    ),
    "score_range": (True, "score_final BETWEEN 0 AND 100"),
    "rank_range": (True, "phone_rank BETWEEN 1 AND phones_client"),
    "one_best": (True, "bests = 1"),
    "phone_days": (False, "days_since_last_phone >= 0"),
    "client_days": (False, "days_since_last_client >= 0"),
    "has_campaign": (False, "distinct_campaigns >= 1"),
    "has_mailing": (False, "distinct_mailings >= 1"),
}

SCORE_INVARIANTS = f"""
    WITH checked AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY client_id, phone) AS twins,
            sum(is_best_phone) OVER (PARTITION BY client_id) AS bests
        FROM ({SCORED}))
    """ + " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, {blocking} AS blocking, count(*) AS rows_checked,
            count(*) - count(*) FILTER ({predicate}) AS violations FROM checked"""
    for name, (blocking, predicate) in _CHECKS.items()
)

_AUDIT_CHECKS = {
    "null_client": "client_id IS NULL",
    "unregistered_client": "client_id IS NOT NULL AND NOT registered",
    "missing_phone": "number IS NULL OR number = ''",
    "malformed_phone": "number <> '' AND NOT regexp_full_match(number, '[0-9]{10,11}')",
    "null_time": "call_ts IS NULL",
    "future_time": f"call_ts > {AS_OF}",
    "bad_flag": "connected IS NULL OR connected NOT IN (0, 1)",
    "missing_duration": "connected = 1 AND connected_secs IS NULL",
    "negative_duration": "connected_secs < 0",
    "code_without_answer": "connected = 0 AND matches > 0",
    "multiplied": "matches > 1",
    "logged_twice": """call_id > first_id
        AND client_id IS NOT NULL AND call_ts IS NOT NULL AND number IS NOT NULL""",
}

SOURCE_AUDIT = """
    WITH audited AS MATERIALIZED (
        SELECT *, rtrim(phone, ' ') AS number,
            client_id IN (SELECT client_id FROM client_register) AS registered,
            (SELECT count(*) FROM aux_config WHERE field_id = 2126 AND record_id = process_type_id)
                AS matches,
            min(call_id) OVER (PARTITION BY client_id, call_ts, rtrim(phone, ' ')) AS first_id
        FROM call_log)
    """ + " UNION ALL ".join(
    f"""SELECT '{name}' AS fault, count(*) AS total_rows, count(*) FILTER ({predicate}) AS bad_rows
        FROM audited"""
    for name, predicate in _AUDIT_CHECKS.items()
)

RPC_AT_CALL_TIME = f"""
    WITH judged AS (
        SELECT client_id, phone, outcome = 'right_party' AS is_now,
            coalesce((SELECT is_active = 1 FROM aux_config_history
                      WHERE field_id = 2126 AND is_active IN (0, 1)
                          AND record_id = process_type_id AND changed_ts <= call_ts
                      ORDER BY changed_ts DESC, edit_id DESC LIMIT 1), false) AS was_then
        {CLIENT_CALLS} AND outcome <> 'not_answered')
    SELECT client_id, phone, count(*) AS answered, count(*) FILTER (is_now) AS rpc_now,
        count(*) FILTER (was_then) AS rpc_then, count(*) FILTER (is_now <> was_then) AS disputed,
        rpc_then / answered AS rpc_rate_then
    FROM judged GROUP BY client_id, phone"""
