"""DuckDB reference query for isotonic calibration, the only fit with a closed-form solution."""

from ringrank.plans.history_sql import CALL_DAY_SCORES

# Max-min formula for isotonic regression: compute the pooled answer rate of every range containing
# a score point, then take the minimum over range ends and the maximum over range starts.
SCORE_TO_PROBABILITY = f"""
    WITH points AS MATERIALIZED (
        SELECT floor(score_final)::INT AS score_point, count(*) AS calls,
            count(*) FILTER (outcome <> 'not_answered') AS answered
        FROM ({CALL_DAY_SCORES}) WHERE score_final IS NOT NULL AND call_ts < '2026-07-01'
        GROUP BY ALL),
    ranges AS (
        SELECT a.score_point AS low, b.score_point AS high,
            sum(b.answered) OVER upward / sum(b.calls) OVER upward AS rate
        FROM points a JOIN points b ON a.score_point <= b.score_point
        WINDOW upward AS (PARTITION BY a.score_point ORDER BY b.score_point))
    SELECT score_point, calls, answered, max(lowest) AS answer_probability
    FROM (SELECT points.*, low, min(rate) AS lowest
          FROM points JOIN ranges ON score_point BETWEEN low AND high GROUP BY ALL)
    GROUP BY ALL"""
