"""DuckDB SQL reference queries for the results of the loading jobs."""

from ringrank.plans.common_sql import CLIENT_CALLS, SCORED, outcomes, scored_sql

CALL_LOG_LANDING = """
    SELECT call_ts::DATE AS call_date, count(*) AS calls,
        count(*) FILTER (connected = 1) AS answered, count(DISTINCT client_id) AS clients,
        min(call_id) AS min_call_id, max(call_id) AS max_call_id,
        coalesce(sum(connected_secs), 0)::BIGINT AS total_secs
    FROM call_log GROUP BY ALL"""

_FIELD_TYPES = {
    "call_id": "BIGINT",
    "client_id": "BIGINT",
    "phone": "VARCHAR",
    "call_ts": "TIMESTAMP",
    "connected": "INT",
    "connected_secs": "INT",
    "process_type_id": "BIGINT",
    "campaign_id": "BIGINT",
    "mailing_id": "BIGINT",
}


def _field_is_valid_sql(position: int, name: str) -> str:
    """Build a SQL predicate that checks that a field is NULL or well-formed.

    A timestamp must round-trip to its source text; a number must be digits with an optional minus.
    """
    raw_field = f"fields[{position}]"
    format_check = f"regexp_full_match({raw_field}, '-?[0-9]+')"
    if name == "call_ts":
        format_check = f"""year(call_ts) BETWEEN 1 AND 9999 AND {raw_field} IN (
            strftime(call_ts, '%Y-%m-%d %H:%M:%S'), strftime(call_ts, '%Y-%m-%d %H:%M:%S.%g'))"""
    return f"({raw_field} IS NULL OR ({name} IS NOT NULL AND {format_check}))"


_TYPED_FIELDS = ", ".join(
    f"try_cast(fields[{position}] AS {sql_type}) AS {name}"
    for position, (name, sql_type) in enumerate(_FIELD_TYPES.items(), 1)
)
_ALL_FIELDS_VALID = " AND ".join(
    _field_is_valid_sql(position, name)
    for position, name in enumerate(_FIELD_TYPES, 1)
    if name != "phone"
)

CALL_EXTRACT_LOAD = rf"""
    WITH stripped AS (
        SELECT line_id,
            regexp_replace(regexp_replace(raw_line, '^\x{{FEFF}}', ''), '\r$', '') AS line
        FROM call_extract),
    split AS (
        SELECT line_id, [nullif(nullif(part, ''), 'NULL') FOR part IN string_split(line, ';')]
            AS fields
        FROM stripped),
    valid AS (
        SELECT * EXCLUDE (fields) FROM (SELECT *, {_TYPED_FIELDS} FROM split)
        WHERE len(fields) = 9 AND call_id IS NOT NULL AND coalesce(connected, 0) IN (0, 1)
            AND {_ALL_FIELDS_VALID})
    SELECT line_id,
        CASE WHEN line IS NULL OR line = '' OR starts_with(line, 'call_id;') THEN 'skipped'
             WHEN call_id IS NULL THEN 'rejected'
             WHEN line_id = max(line_id) OVER (PARTITION BY call_id) THEN 'loaded'
             ELSE 'superseded' END AS line_status,
        valid.* EXCLUDE (line_id)
    FROM stripped LEFT JOIN valid USING (line_id)"""

LATEST_CHANGES = """
    SELECT *, count(DISTINCT change_id) OVER (PARTITION BY call_id) AS changes
    FROM call_feed WHERE change_kind IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY change_id DESC) = 1"""

CALL_LOG_MERGE = f"""
    SELECT *, NULL::BIGINT AS last_change_id FROM call_log
    WHERE call_id NOT IN (SELECT call_id FROM ({LATEST_CHANGES}))
    UNION ALL
    SELECT {", ".join(_FIELD_TYPES)}, change_id FROM ({LATEST_CHANGES})
    WHERE change_kind <> 'delete'"""

DAILY_PAIR_ROLLUP = f"""
    SELECT call_ts::DATE AS call_date, client_id, phone, count(*) AS attempts,
        count(*) FILTER (outcome <> 'not_answered') AS answered,
        count(*) FILTER (outcome = 'right_party') AS rpc,
        count(connected_secs) FILTER (outcome <> 'not_answered') AS timed_calls,
        coalesce(sum(connected_secs) FILTER (outcome <> 'not_answered'), 0)::BIGINT AS talk_secs,
        min(call_ts) AS first_call_ts, max(call_ts) AS last_call_ts,
        list_sort(list_distinct(list(campaign_id))) AS campaign_ids,
        list_sort(list_distinct(list(mailing_id))) AS mailing_ids
    FROM (SELECT *, unnest(range(code_rows)) AS repeat {CLIENT_CALLS}) GROUP BY ALL"""

INCREMENTAL_RESCORE = f"""
    SELECT later.*, earlier.score_class AS previous_class
    FROM ({scored_sql(outcomes(CALL_LOG_MERGE), "TIMESTAMP '2026-08-15'")}) later
    LEFT JOIN ({SCORED}) earlier
        ON earlier.client_id = later.client_id AND earlier.phone IS NOT DISTINCT FROM later.phone"""

CONTACT_SCORES_FROM_ROLLUP = SCORED
