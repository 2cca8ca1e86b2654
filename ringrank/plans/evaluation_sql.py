"""DuckDB reference queries for the score evaluation jobs."""

from ringrank.plans.common_sql import (
    CLIENT_CALLS,
    FUNNEL_AGGREGATES,
    JULY_CALLS,
    CLASS_LABELS,
    recency,
    relief,
    snapshot_sql,
)

# `opening` is the score snapshot on 1 July; `july` is that month's calls left-joined to it by pair.
JULY_BACKTEST_CTES = f"""
    WITH opening AS MATERIALIZED ({snapshot_sql("2026-07-01")}),
    july AS MATERIALIZED (
        SELECT c.*, o.* EXCLUDE (client_id, phone, phones_client),
            (SELECT max(phones_client) FROM opening WHERE client_id = c.client_id) AS phones_client
        FROM ({JULY_CALLS}) c
        LEFT JOIN opening o
            ON o.client_id = c.client_id AND o.phone IS NOT DISTINCT FROM c.phone)"""

_HIT_RATES = f"""
    SELECT label AS score_class, {FUNNEL_AGGREGATES}, answered / nullif(calls, 0) AS hit_rate,
        rpc / nullif(calls, 0) AS rpc_hit_rate
    FROM (SELECT {CLASS_LABELS} AS label UNION ALL SELECT 'unscored')
    LEFT JOIN july ON label = coalesce(july.score_class, 'unscored') GROUP BY label"""

KPI_HIT_RATE = f"{JULY_BACKTEST_CTES} {_HIT_RATES}"

KPI_SCORECARD = f"""{JULY_BACKTEST_CTES},
    rates AS (
        SELECT max(hit_rate) FILTER (score_class[1] = 'A') AS a,
            max(hit_rate) FILTER (score_class[1] = 'E') AS e
        FROM ({_HIT_RATES})),
    figures(kpi, kpi_value, target) AS (
        SELECT 'hit_rate_a', a, 0.4e0 FROM rates
        UNION ALL SELECT 'hit_rate_e', e, 0.08e0 FROM rates
        UNION ALL SELECT 'lift_a_e', a / nullif(e, 0), 5e0 FROM rates
        UNION ALL SELECT 'attempt_reduction',
            1 - ((SELECT count(*) FROM july) / 31) / (nullif(count(*), 0) / 30), 0.25e0
            {CLIENT_CALLS} AND call_ts >= '2026-06-01' AND call_ts < '2026-07-01'
        UNION ALL SELECT 'best_phone_share',
            count(*) FILTER (phone_rank = 1) / nullif(count(*), 0), 0.6e0
            FROM july WHERE outcome = 'right_party' AND phones_client IS NOT NULL)
    SELECT *, if(kpi = 'hit_rate_e', kpi_value < target, kpi_value > target) AS met FROM figures"""

KPI_RPC_BY_RANK = f"""{JULY_BACKTEST_CTES}
    SELECT phones_client > 1 AS several_phones,
        coalesce(if(phone_rank > 3, '4+', phone_rank::VARCHAR), 'new') AS rank_group, {FUNNEL_AGGREGATES},
        answered / calls AS hit_rate,
        rpc / nullif(sum(rpc) OVER (PARTITION BY several_phones), 0) AS rpc_share
    FROM july WHERE phones_client IS NOT NULL GROUP BY 1, 2"""


def _discrimination_sql(predictor: str, target: str, hit_condition: str) -> str:
    """Build a query for AUC (from the rank sum of positives) and KS (from the empirical CDFs)."""
    return f"""
    SELECT '{predictor}' AS predictor, '{target}' AS target,
        count(*) FILTER (hit) AS positives, count(*) FILTER (NOT hit) AS negatives,
        (sum(midrank) FILTER (hit) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc,
        max(abs(hit_share - miss_share)) AS ks
    FROM (SELECT hit, (rank() OVER up + count(*) OVER up) / 2 AS midrank,
              count(*) FILTER (hit) OVER up / nullif(count(*) FILTER (hit) OVER (), 0) AS hit_share,
              count(*) FILTER (NOT hit) OVER up / nullif(count(*) FILTER (NOT hit) OVER (), 0)
                  AS miss_share
          FROM (SELECT *, {hit_condition} AS hit FROM july WHERE score_final IS NOT NULL)
          WINDOW up AS (ORDER BY {predictor}))"""


SCORE_DISCRIMINATION = JULY_BACKTEST_CTES + " UNION ALL ".join(
    _discrimination_sql(predictor, target, hit_condition)
    for predictor in ("score_final", "score_phone", "score_client", "answer_rate_phone")
    for target, hit_condition in (
        ("answered", "outcome <> 'not_answered'"),
        ("right_party", "outcome = 'right_party'"),
    )
)

CUTOFF_TRADEOFF = f"""{JULY_BACKTEST_CTES},
    cutoffs AS (SELECT range::INT AS cutoff FROM range(101)),
    base AS (
        SELECT cutoff, count(client_id) AS pairs_kept, count(DISTINCT client_id) AS clients_kept
        FROM cutoffs LEFT JOIN opening ON score_final >= cutoff GROUP BY cutoff),
    kept AS (
        SELECT cutoff, {FUNNEL_AGGREGATES} FROM cutoffs LEFT JOIN july ON score_final >= cutoff GROUP BY ALL)
    SELECT base.*, calls AS calls_kept, answered AS answered_kept, rpc AS rpc_kept,
        answered / nullif(calls, 0) AS hit_rate,
        1 - calls / nullif(max(calls) OVER (), 0) AS calls_saved_share,
        1 - rpc / nullif(max(rpc) OVER (), 0) AS rpc_lost_share
    FROM base JOIN kept USING (cutoff)"""

WEIGHT_GRID_BACKTEST = f"""{JULY_BACKTEST_CTES},
    grid AS (
        SELECT phone_percent, unnest([40, 50, 60, 70, 80]) AS rate_percent
        FROM (SELECT unnest([50, 60, 70, 80, 90]) AS phone_percent)),
    predicted AS (
        SELECT grid.*, phone_percent / 100 AS w, rate_percent / 100 AS r,
            (outcome <> 'not_answered')::INT AS y,
            w * (r * answer_rate_phone + (1 - r) / 2 * ({recency("phone")} + {relief("phone")}))
            + (1 - w) * (r * answer_rate_client
                         + (1 - r) / 2 * ({recency("client")} + {relief("client")})) AS p
        FROM grid LEFT JOIN july ON score_final IS NOT NULL)
    SELECT phone_percent, rate_percent, phone_percent = 70 AND rate_percent = 60 AS is_current,
        count(y) AS calls, avg((y - p) ^ 2) AS brier,
        if(min(p) < max(p) AND min(y) < max(y), corr(p, y), NULL) AS correlation
    FROM predicted GROUP BY 1, 2"""

FALLBACK_EFFECT = f"""{JULY_BACKTEST_CTES},
    followed AS (
        SELECT next.outcome,
            CASE WHEN next.call_id IS NULL THEN 'none' WHEN o.phone_rank = 1 THEN 'same_phone'
                 WHEN o.phone_rank = 2 THEN 'second_phone' ELSE 'other_phone' END AS step
        FROM july miss
        LEFT JOIN ({CLIENT_CALLS}) next ON next.client_id = miss.client_id
            AND next.call_ts > miss.call_ts AND next.call_ts <= miss.call_ts + INTERVAL 24 HOUR
        LEFT JOIN opening o
            ON o.client_id = next.client_id AND o.phone IS NOT DISTINCT FROM next.phone
        WHERE miss.outcome = 'not_answered' AND miss.phone_rank = 1 AND miss.phones_client > 1
        QUALIFY row_number() OVER (
            PARTITION BY miss.call_id ORDER BY next.call_ts, next.call_id) = 1)
    SELECT next_step, count(step) AS misses,
        count(*) FILTER (outcome <> 'not_answered') AS answered,
        count(*) FILTER (outcome = 'right_party') AS rpc,
        answered / nullif(misses, 0) AS recovery_rate
    FROM (SELECT unnest(['same_phone', 'second_phone', 'other_phone', 'none']) AS next_step)
    LEFT JOIN followed ON step = next_step GROUP BY next_step"""

_ARM_COMPARISONS = " UNION ALL ".join(
    f"""SELECT '{metric}' AS metric,
            count(c) AS n_control, count(t) AS n_treatment,
            avg(c) AS mean_control, avg(t) AS mean_treatment,
            (avg(t) - avg(c)) / nullif(sqrt(var_samp(t) / count(t) + var_samp(c) / count(c)), 0)
                AS z_score
        FROM (SELECT if(arm = 'control', {expr}, NULL) AS c,
                  if(arm = 'treatment', {expr}, NULL) AS t FROM clients)"""
    for metric, expr in {
        "attempts": "calls",
        "rpc": "rpc",
        "reached": "least(rpc, 1)",
        "hit_rate": "answered / nullif(calls, 0)",
    }.items()
)

TRIAL_READOUT = f"""
    WITH arms AS (
        SELECT client_id, min(arm) AS arm FROM trial_arms
        WHERE client_id IS NOT NULL AND arm IN ('control', 'treatment')
        GROUP BY client_id HAVING count(DISTINCT trial_arms.arm) = 1),
    clients AS MATERIALIZED (
        SELECT client_id, arm, {FUNNEL_AGGREGATES} FROM arms LEFT JOIN ({JULY_CALLS}) USING (client_id)
        GROUP BY ALL)
    {_ARM_COMPARISONS}"""
