"""DuckDB reference queries for the daily pipelines."""

from ringrank.plans import queues_sql
from ringrank.plans.common_sql import SCORED, outcomes, scored_sql
from ringrank.plans.loading_sql import CALL_EXTRACT_LOAD, CALL_LOG_MERGE, LATEST_CHANGES


def _row_number_sql(order_by: str) -> str:
    return f"row_number() OVER (ORDER BY {order_by})"


# Queue name -> SQL expressions for (list_name, queue_position, phone_rank).
_QUEUES = {
    "daily_dialer_feed": ("NULL::VARCHAR", "queue_position", "phone_rank"),
    "queue_best_phone": ("NULL", _row_number_sql("score_final DESC, client_id"), "1"),
    "queue_high_priority": (
        "NULL",
        _row_number_sql("score_final DESC, client_id"),
        "1",
    ),
    "queue_top_phones": (
        "NULL",
        _row_number_sql("client_id, phone_rank"),
        "phone_rank",
    ),
    "phone_gap": ("NULL", _row_number_sql("gap DESC, client_id"), "1"),
    "capacity_queues": ("capacity_level", "queue_position", "1"),
    "message_priority_queue": ("product", "send_position", "1"),
}

_QUEUE_ENTRIES = " UNION ALL ".join(
    f"""SELECT '{name}' AS queue_name, {list_name} AS list_name, {position} AS queue_position,
            client_id, {rank} AS phone_rank
        FROM ({getattr(queues_sql, name.upper())})"""
    for name, (list_name, position, rank) in _QUEUES.items()
)

DAILY_QUEUE_RUN = f"""
    SELECT queue_name, list_name, queue_position, client_id, client_code, phone, phone_rank,
        score_final, score_class
    FROM ({_QUEUE_ENTRIES}) JOIN ({SCORED}) USING (client_id, phone_rank)"""

_MAINTAINED_LOG = f"""
    SELECT * EXCLUDE (last_change_id) FROM ({CALL_LOG_MERGE})
    UNION ALL
    SELECT * EXCLUDE (line_id, line_status) FROM ({CALL_EXTRACT_LOAD})
    WHERE line_status = 'loaded' AND call_id NOT IN (SELECT call_id FROM call_log)
        AND call_id NOT IN (SELECT call_id FROM ({LATEST_CHANGES}))"""

MAINTAINED_LOG_SCORES = f"""
    SELECT * EXCLUDE (is_fed),
        if(is_fed, row_number() OVER (
            PARTITION BY is_fed ORDER BY score_final DESC, client_id, phone_rank), NULL)
            AS queue_position
    FROM (SELECT *, phone_rank <= 2 AND score_final >= 40 AS is_fed
          FROM ({scored_sql(outcomes(_MAINTAINED_LOG), "TIMESTAMP '2026-08-15'")}))"""
