"""DuckDB SQL reference queries for the queue and contact list jobs."""

from ringrank.plans.common_sql import (
    AS_OF,
    BEST_PAIRS,
    FINAL_SCORES,
    SCORED,
    snapshot_sql,
)
from ringrank.plans.variants_sql import CHANNEL_SCORES

_LEVELS = """(VALUES ('low', 70), ('medium', 50), ('high', 30), ('mass', 20))
    levels(capacity_level, cutoff)"""

DAILY_DIALER_FEED = f"""
    SELECT row_number() OVER (ORDER BY score_final DESC, client_id, phone_rank) AS queue_position,
        client_id, client_code, phone, phone_rank, score_final, score_class
    FROM ({SCORED}) WHERE phone_rank <= 2 AND score_class[1] IN ('A', 'B', 'C')"""

QUEUE_BEST_PHONE = f"SELECT * {BEST_PAIRS}"

QUEUE_TOP_PHONES = f"SELECT * FROM ({SCORED}) WHERE phone_rank <= 2"

QUEUE_HIGH_PRIORITY = f"SELECT * {BEST_PAIRS} AND score_final >= 60"

PHONE_GAP = f"""
    SELECT client_id, phone AS best_phone, score_phone AS score_phone_1,
        lead(score_phone) OVER (PARTITION BY client_id ORDER BY phone_rank) AS score_phone_2,
        score_phone_1 - score_phone_2 AS gap
    FROM ({SCORED}) QUALIFY phone_rank = 1 AND gap > 0.3e0"""

CAPACITY_QUEUES = f"""
    SELECT capacity_level, cutoff,
        row_number() OVER (PARTITION BY cutoff ORDER BY score_final DESC, client_id)
            AS queue_position,
        client_id, phone, score_final, score_class
    FROM ({BEST_PAIRS}) JOIN {_LEVELS} ON score_final >= cutoff"""

MESSAGE_PRIORITY_QUEUE = f"""
    WITH latest AS (
        FROM product_propensity
        WHERE product IS NOT NULL AND scored_ts <= {AS_OF} AND propensity BETWEEN 0 AND 1
        QUALIFY row_number() OVER (
            PARTITION BY client_id, product ORDER BY scored_ts DESC, propensity DESC) = 1),
    offers AS (
        SELECT product, client_id, client_code, phone, score_final, propensity,
            0.5e0 * score_final + 50 * propensity AS combined_score
        FROM ({BEST_PAIRS}) JOIN latest USING (client_id))
    SELECT product,
        row_number() OVER (PARTITION BY product ORDER BY combined_score DESC, client_id)
            AS send_position,
        * EXCLUDE (product)
    FROM offers"""

DIALER_FEED_DELTA = f"""
    WITH earlier AS (FROM ({snapshot_sql("2026-07-24")}) WHERE phone_rank = 1 AND score_final >= 40),
    later AS (FROM ({snapshot_sql("2026-07-31")}) WHERE phone_rank = 1 AND score_final >= 40)
    SELECT client_id,
        CASE WHEN earlier.score_class IS NULL THEN 'add'
             WHEN later.score_class IS NULL THEN 'remove'
             WHEN earlier.phone IS DISTINCT FROM later.phone THEN 'switch_phone'
             WHEN earlier.score_class <> later.score_class THEN 'reclass' END AS change_kind,
        earlier.phone AS old_phone, earlier.score_class AS old_class,
        later.phone AS new_phone, later.score_class AS new_class
    FROM earlier FULL JOIN later USING (client_id)
    WHERE change_kind IS NOT NULL"""

MAILING_SCORES = f"""
    WITH known AS MATERIALIZED ({SCORED}),
    entries AS (
        SELECT DISTINCT mailing_id, campaign_id, client_id, rtrim(phone, ' ') AS phone
        FROM mailing_entries WHERE client_id IS NOT NULL AND rtrim(phone, ' ') <> ''),
    layers AS (
        SELECT entries.*,
            CASE WHEN pair.client_id IS NOT NULL THEN 'known_phone'
                 WHEN client.client_id IS NOT NULL THEN 'new_phone'
                 ELSE 'new_client' END AS history,
            coalesce(pair.score_phone, 0.26e0) AS score_phone,
            coalesce(client.score_client, 0.26e0) AS score_client
        FROM entries
        LEFT JOIN known pair ON pair.client_id = entries.client_id AND pair.phone = entries.phone
        LEFT JOIN known client ON client.client_id = entries.client_id AND client.phone_rank = 1)
    SELECT *, {FINAL_SCORES} FROM layers"""

CAMPAIGN_DIAL_LISTS = f"""
    SELECT campaign_id,
        row_number() OVER (PARTITION BY campaign_id ORDER BY score_final DESC, client_id)
            AS list_position,
        client_id, phone, mailing_id, score_final, score_class
    FROM (FROM ({MAILING_SCORES}) QUALIFY row_number() OVER (
        PARTITION BY campaign_id, client_id ORDER BY score_final DESC, phone, mailing_id) = 1)
    JOIN campaigns USING (campaign_id) JOIN {_LEVELS} USING (capacity_level)
    WHERE score_final >= cutoff"""

ALTERNATIVE_CHANNEL_QUEUE = f"""
    WITH channels AS MATERIALIZED ({CHANNEL_SCORES}),
    voice AS (FROM channels WHERE channel = 'voice' AND phone_rank = 1 AND score_class[1] = 'C'),
    alt AS (
        FROM channels WHERE channel <> 'voice' AND phone <> ''
        QUALIFY row_number() OVER (
            PARTITION BY client_id ORDER BY score_final DESC, channel, phone_rank) = 1)
    SELECT client_id, voice.phone AS voice_phone, voice.score_final AS voice_score,
        alt.channel AS alt_channel, alt.phone AS alt_phone, alt.score_final AS alt_score,
        coalesce(alt_score > voice_score, false) AS use_alternative
    FROM voice LEFT JOIN alt USING (client_id)"""
