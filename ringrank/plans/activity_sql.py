"""DuckDB reference queries for the dialing activity reports."""

from ringrank.plans.common_sql import (
    BEST_PAIRS,
    CLIENT_CALLS,
    FUNNEL_AGGREGATES,
    OUTCOMES,
)
from ringrank.plans.reports_sql import CLIENT_PROFILES

CAMPAIGN_FUNNEL = f"""
    SELECT grain, campaign_id, mailing_id, campaign_name, calls, answered, rpc, clients,
        clients_reached, answered / calls AS answer_rate, rpc / greatest(answered, 1) AS rpc_rate
    FROM (SELECT CASE grouping(campaign_id, mailing_id)
                  WHEN 0 THEN 'mailing' WHEN 1 THEN 'campaign' ELSE 'total' END AS grain,
              campaign_id, mailing_id, {FUNNEL_AGGREGATES}, count(DISTINCT client_id) AS clients,
              count(DISTINCT client_id) FILTER (outcome = 'right_party') AS clients_reached
          FROM ({OUTCOMES}) GROUP BY ROLLUP (campaign_id, mailing_id))
    LEFT JOIN campaigns USING (campaign_id) WHERE calls > 0"""

CAMPAIGN_OVERLAP = f"""
    WITH audience AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY campaign_id) AS size
        FROM (SELECT DISTINCT campaign_id, client_id {CLIENT_CALLS}
              AND call_ts >= '2026-07-01 12:00:00'))
    SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared_clients,
        count(*) FILTER (attempts_30d_client >= 12) AS saturated_clients,
        shared_clients / (max(a.size + b.size) - shared_clients) AS overlap
    FROM audience a JOIN audience b USING (client_id) JOIN ({BEST_PAIRS}) USING (client_id)
    WHERE a.campaign_id < b.campaign_id GROUP BY 1, 2"""

SEAT_LOAD = """
    WITH talks AS (
        SELECT call_ts AS begins, call_ts + to_seconds(connected_secs) AS ends FROM call_log
        WHERE connected = 1 AND connected_secs > 0),
    pieces AS MATERIALIZED (
        SELECT hour_start, greatest(begins, hour_start) AS begins,
            least(ends, hour_start + INTERVAL 1 HOUR) AS ends
        FROM talks
        JOIN range(TIMESTAMP '2026-01-01', TIMESTAMP '2026-08-01', INTERVAL 1 HOUR) h(hour_start)
            ON talks.begins < hour_start + INTERVAL 1 HOUR AND talks.ends > hour_start),
    levels AS (
        SELECT hour_start, instant, count(*) AS seats
        FROM (SELECT DISTINCT hour_start, begins AS instant FROM pieces)
        JOIN pieces USING (hour_start) WHERE begins <= instant AND instant < ends GROUP BY ALL)
    SELECT hour_start, count(*) AS conversations,
        sum(epoch_us(ends) - epoch_us(begins)) / 1e6 AS busy_secs,
        (SELECT max(seats) FROM levels WHERE levels.hour_start = pieces.hour_start) AS peak_seats
    FROM pieces GROUP BY hour_start"""

BEST_HOUR = f"""
    SELECT client_id, best_hour, calls, answered, answered / calls AS answer_rate,
        sum(answered) OVER client / sum(calls) OVER client AS overall_rate, calls < 5 AS unstable
    FROM (SELECT client_id, hour(call_ts)::INT AS best_hour, {FUNNEL_AGGREGATES} {CLIENT_CALLS} GROUP BY ALL)
    WINDOW client AS (PARTITION BY client_id)
    QUALIFY answered > 0 AND row_number() OVER (
        PARTITION BY client_id ORDER BY answer_rate DESC, calls DESC, best_hour) = 1"""

HOUR_WEEKDAY_PROFILE = f"""
    SELECT *, answered / calls AS answer_rate,
        answer_rate / nullif(sum(answered) OVER kind / sum(calls) OVER kind, 0) AS lift
    FROM (SELECT profile, isodow(call_ts)::INT AS weekday, hour(call_ts)::INT AS call_hour, {FUNNEL_AGGREGATES}
          FROM ({OUTCOMES}) JOIN ({CLIENT_PROFILES}) USING (client_id) GROUP BY ALL)
    WINDOW kind AS (PARTITION BY profile)"""

CONTACT_SURVIVAL = f"""
    WITH attempts AS (
        SELECT outcome, row_number() OVER pair AS attempt_no,
            count(*) FILTER (outcome = 'right_party')
                OVER (pair ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_contacts
        {CLIENT_CALLS} WINDOW pair AS (PARTITION BY client_id, phone ORDER BY call_ts, call_id))
    SELECT attempt_no, count(*) AS at_risk,
        count(*) FILTER (outcome = 'right_party') AS first_contacts,
        first_contacts / at_risk AS hazard,
        product(1 - hazard) OVER (ORDER BY attempt_no) AS unreached_share
    FROM attempts WHERE earlier_contacts = 0 GROUP BY attempt_no"""
