"""DuckDB reference queries for the streaming tables after all input has been processed."""

from ringrank.plans.common_sql import (
    BEST_PAIRS,
    CLIENT_CALLS,
    FUNNEL_AGGREGATES,
    OUTCOMES,
    PAIRS,
    SINCE,
)
from ringrank.plans.evaluation_sql import JULY_BACKTEST_CTES
from ringrank.plans.loading_sql import LATEST_CHANGES

STREAM_CALL_INGEST = f"""
    WITH latest AS MATERIALIZED ({LATEST_CHANGES})
    SELECT latest.call_id, live.client_id, live.phone, live.call_ts, live.connected,
        live.connected_secs, live.process_type_id, live.campaign_id, live.mailing_id,
        latest.change_id AS last_change_id, latest.change_kind = 'delete' AS is_deleted,
        latest.changes
    FROM latest
    LEFT JOIN latest live ON live.call_id = latest.call_id AND live.change_kind <> 'delete'"""

STREAM_PHONE_METRICS = PAIRS

STREAM_BEST_PHONE = f"""
    SELECT client_id, client_code, phone, phones_client, attempts_client, score_phone,
        score_client, score_final, score_class
    {BEST_PAIRS}"""

STREAM_HOURLY_FUNNEL = f"""
    SELECT date_trunc('hour', call_ts) AS hour_start, campaign_id, {FUNNEL_AGGREGATES},
        coalesce(sum(connected_secs) FILTER (outcome <> 'not_answered'), 0)::BIGINT AS talk_secs,
        answered / calls AS answer_rate
    FROM ({OUTCOMES}) GROUP BY 1, 2"""

STREAM_HIT_RATE = f"""{JULY_BACKTEST_CTES}
    SELECT *, answered / calls AS hit_rate,
        (score_class[1] = 'A' AND hit_rate <= 0.4) OR (score_class[1] = 'E' AND hit_rate >= 0.08)
            AS off_target
    FROM (SELECT call_ts::DATE AS call_date, coalesce(score_class, 'unscored') AS score_class,
              {FUNNEL_AGGREGATES}
          FROM july GROUP BY 1, 2)"""

STREAM_ROLLING_PRESSURE = f"""
    SELECT run_date, client_id, count(*) AS calls_30d,
        count(*) FILTER (outcome <> 'not_answered') AS answered_30d
    FROM (SELECT *, call_ts::DATE + unnest(range(1, 31))::INT AS run_date {CLIENT_CALLS})
    WHERE run_date <= '2026-08-01' GROUP BY ALL HAVING calls_30d >= 12"""

STREAM_SATURATION_ALERTS = f"""
    WITH calls AS MATERIALIZED ({CLIENT_CALLS})
    SELECT this.call_id, this.client_id, this.phone, this.call_ts,
        min(past.call_ts) AS oldest_call_ts,
        count(*) FILTER (past.outcome <> 'not_answered') AS answered
    FROM calls this JOIN calls past
        ON past.client_id = this.client_id AND past.phone IS NOT DISTINCT FROM this.phone
        AND past.call_ts BETWEEN this.call_ts - INTERVAL 30 DAY AND this.call_ts
    WHERE past.call_ts < this.call_ts OR past.call_id <= this.call_id
    GROUP BY ALL HAVING count(*) = 6"""

STREAM_DIAL_SESSIONS = f"""
    WITH marked AS (
        SELECT *, coalesce(call_ts > lag(call_ts) OVER in_order + INTERVAL 30 MINUTE, true) AS opens
        {CLIENT_CALLS} WINDOW in_order AS (PARTITION BY client_id ORDER BY call_ts, call_id))
    SELECT client_id, min(call_ts) AS session_start, max(call_ts) AS session_end,
        count(*) AS calls, count(*) FILTER (outcome <> 'not_answered') AS answered,
        count(DISTINCT phone) AS phones
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY client_id ORDER BY call_ts) AS burst
          FROM marked)
    GROUP BY client_id, burst"""

STREAM_MESSAGE_FOLLOWUP = f"""
    SELECT message_id, m.client_id, m.phone, sent_ts, count(call_id) AS calls,
        count(*) FILTER (outcome <> 'not_answered') AS answered,
        min(call_ts) FILTER (outcome <> 'not_answered') AS first_answer_ts
    FROM (SELECT DISTINCT message_id, client_id, rtrim(phone, ' ') AS phone, sent_ts
          FROM message_log
          WHERE client_id IS NOT NULL AND phone IS NOT NULL AND sent_ts >= {SINCE}) m
    LEFT JOIN ({OUTCOMES}) c ON c.client_id = m.client_id AND c.phone = m.phone
        AND call_ts > sent_ts AND call_ts <= sent_ts + INTERVAL 24 HOUR
    GROUP BY ALL"""
