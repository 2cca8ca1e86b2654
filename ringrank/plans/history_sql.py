"""DuckDB reference queries for the score history jobs."""

from ringrank.plans.common_sql import (
    ALL_SCORES,
    AS_OF,
    CLIENT_CALLS,
    CLASS_LABELS,
    pressure_band,
    rest_band,
    snapshot_sql,
)

_SNAPSHOT_DATES = [f"2026-{month:02d}-01" for month in range(2, 9)]

SCORE_SNAPSHOTS = " UNION ALL ".join(
    f"""SELECT DATE '{day}' AS snapshot_date, client_id, phone, phone_rank, attempts_phone,
            days_since_last_phone, attempts_30d_phone, score_phone, score_client, score_final,
            score_class
        FROM ({snapshot_sql(day)})"""
    for day in _SNAPSHOT_DATES
)

SCORE_DRIFT = f"""
    WITH cells AS (
        SELECT snapshot_date, {CLASS_LABELS} AS score_class
        FROM (SELECT unnest({_SNAPSHOT_DATES})::DATE AS snapshot_date)),
    shares AS (
        SELECT snapshot_date, score_class, count(client_id) AS pairs,
            pairs / greatest(sum(pairs) OVER (PARTITION BY snapshot_date), 1) AS class_share
        FROM cells LEFT JOIN ({SCORE_SNAPSHOTS}) USING (snapshot_date, score_class) GROUP BY 1, 2),
    terms AS (
        SELECT *,
            lag(class_share) OVER (PARTITION BY score_class ORDER BY snapshot_date)
                AS previous_share,
            (greatest(class_share, 1e-4) - greatest(previous_share, 1e-4))
                * ln(greatest(class_share, 1e-4) / greatest(previous_share, 1e-4)) AS psi_term
        FROM shares)
    SELECT *, sum(psi_term) OVER (PARTITION BY snapshot_date) AS psi
    FROM terms WHERE snapshot_date >= '2026-03-01'"""

CLASS_MIGRATION = f"""
    SELECT coalesce(a.score_class, 'unscored') AS from_class, b.score_class AS to_class,
        count(*) AS pairs, pairs / sum(pairs) OVER (PARTITION BY from_class) AS from_share,
        count(*) FILTER (b.phone_rank = 1 AND a.phone_rank IS DISTINCT FROM 1) AS became_best,
        count(*) FILTER (a.phone_rank = 1 AND b.phone_rank > 1) AS lost_best,
        avg(a.score_final) AS mean_score_before, avg(b.score_final) AS mean_score_after
    FROM ({snapshot_sql("2026-08-01")}) b LEFT JOIN ({snapshot_sql("2026-07-01")}) a
        ON a.client_id = b.client_id AND a.phone IS NOT DISTINCT FROM b.phone
    GROUP BY 1, 2"""

# Project daily scores for the 61 days after the run, and after each future-dated call.
_DAILY_SCORE_FORECAST = f"""
    WITH clocks AS (
        SELECT DISTINCT client_id, greatest(call_ts::DATE + TIME '12:00', {AS_OF})
            + to_days(unnest(range(62))::INT) AS clock
        {CLIENT_CALLS}),
    pairs AS (
        SELECT client_id, phone, clock, sum(code_rows) AS tries,
            sum(if(outcome = 'not_answered', 0, code_rows)) AS hits,
            min(clock::DATE - call_ts::DATE) AS days_since_last_phone,
            sum(if(call_ts >= clock - INTERVAL 30 DAY, code_rows, 0)) AS attempts_30d_phone
        FROM ({CLIENT_CALLS}) JOIN clocks USING (client_id)
        GROUP BY client_id, phone, clock)
    SELECT *, hits / tries AS answer_rate_phone,
        sum(hits) OVER client / sum(tries) OVER client AS answer_rate_client,
        min(days_since_last_phone) OVER client AS days_since_last_client,
        sum(attempts_30d_phone) OVER client AS attempts_30d_client
    FROM pairs WINDOW client AS (PARTITION BY client_id, clock)"""

# Scores never decrease during a cooldown, so the first is the minimum and the last the maximum.
REST_FORECAST = f"""
    SELECT client_id, phone, min(score) AS score_final, max(score) AS rested_score,
        min(least(clock::DATE, DATE '9999-12-31')) FILTER (score >= 50) AS recovery_date,
        if(rested_score >= 50, 'temporary', 'permanent') AS exclusion
    FROM (SELECT client_id, phone, clock, score_final AS score
          FROM (SELECT *, {ALL_SCORES} FROM ({_DAILY_SCORE_FORECAST})))
    GROUP BY client_id, phone HAVING score_final < 50"""


def _prior_totals_sql(layer: str, key: str) -> str:
    """Build a query that aggregates calls from all earlier days for each `key` and call date."""
    return f"""
    WITH days AS MATERIALIZED (
        SELECT {key} AS owner, call_ts::DATE AS call_date, sum(code_rows) AS tries,
            sum(if(outcome = 'not_answered', 0, code_rows)) AS hits
        {CLIENT_CALLS} GROUP BY ALL)
    SELECT today.owner, today.call_date, sum(past.tries)::BIGINT AS attempts_{layer},
        sum(past.hits) / sum(past.tries) AS answer_rate_{layer},
        min(today.call_date - past.call_date)::INT AS days_since_last_{layer},
        sum(if(today.call_date - past.call_date <= 30, past.tries, 0))::BIGINT
            AS attempts_30d_{layer}
    FROM days today JOIN days past ON past.owner = today.owner AND past.call_date < today.call_date
    GROUP BY ALL"""


_PAIR_KEY = "concat(client_id, ':' || phone)"

CALL_DAY_SCORES = f"""
    SELECT call_id, client_id, phone, call_ts, outcome, attempts_phone, answer_rate_phone,
        days_since_last_phone, attempts_30d_phone, answer_rate_client, days_since_last_client,
        attempts_30d_client, score_final, score_class
    FROM (SELECT *, {ALL_SCORES} FROM ({CLIENT_CALLS})
          LEFT JOIN ({_prior_totals_sql("phone", _PAIR_KEY)}) p
              ON p.owner = {_PAIR_KEY} AND p.call_date = call_ts::DATE
          LEFT JOIN ({_prior_totals_sql("client", "client_id")}) c
              ON c.owner = client_id AND c.call_date = call_ts::DATE)"""

_BANDS_BY_LAYER = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, {rest_band(layer)} AS rest_band,
            {pressure_band(layer)} AS pressure_band, outcome
        FROM mornings WHERE days_since_last_{layer} IS NOT NULL"""
    for layer in ("phone", "client")
)

FATIGUE_RECENCY_RESPONSE = f"""
    WITH mornings AS MATERIALIZED ({CALL_DAY_SCORES})
    SELECT layer, rest_band, pressure_band, count(*) AS calls,
        count(*) FILTER (outcome <> 'not_answered') AS answered, answered / calls AS answer_rate,
        answer_rate / nullif(sum(answered) OVER same / sum(calls) OVER same, 0) AS lift
    FROM ({_BANDS_BY_LAYER}) GROUP BY 1, 2, 3 WINDOW same AS (PARTITION BY layer)"""
