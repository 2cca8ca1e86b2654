"""Jobs that build prioritized contact queues for the dialer and the messaging system."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ringrank.operators import channels, mailings, matching, queues, scoring, snapshots
from ringrank.operators.metrics import PHONE_METRICS, pair_metrics
from ringrank.plans.common import read_outcomes, read_pair_metrics, get_run_output
from ringrank.settings import CAPACITY_CUTOFFS, DEFAULTS, Settings
from ringrank.sources.tables import read_table


def daily_dialer_feed(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    top_n: int = 2,
    classes: Sequence[str] = ("A", "B", "C"),
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the daily dialer feed: each client's `top_n` phones, filtered to `classes`.

    The feed is sorted in queue order and published atomically under the run date.
    Returns the published feed.
    """
    top_pairs = scoring.get_top_pairs(
        read_pair_metrics(spark, data_dir, settings), settings, top_n
    )
    enriched = scoring.with_client_code(
        top_pairs, read_table(spark, data_dir, "client_register")
    )
    return get_run_output(spark, output_dir, settings).publish(
        queues.build_dialer_feed(enriched, classes)
    )


def queue_best_phone(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each client's best phone with all scored columns, sorted by descending score."""
    metrics = pair_metrics(read_outcomes(spark, data_dir, settings), settings)
    best_pairs = scoring.get_best_pairs(metrics, settings, keep=PHONE_METRICS)
    enriched = scoring.with_client_code(
        best_pairs, read_table(spark, data_dir, "client_register")
    )
    return scoring.sort_by_queue_order(scoring.select_scored_columns(enriched))


def queue_top_phones(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, *, top_n: int = 2
) -> DataFrame:
    """Return each client's `top_n` phones in rank order, so the dialer can fall back to the next."""
    metrics = pair_metrics(read_outcomes(spark, data_dir, settings), settings)
    top_pairs = scoring.get_top_pairs(metrics, settings, top_n, keep=PHONE_METRICS)
    enriched = scoring.with_client_code(
        top_pairs, read_table(spark, data_dir, "client_register")
    )
    return scoring.select_scored_columns(enriched).orderBy("client_id", "phone_rank")


def queue_high_priority(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    classes: Sequence[str] = ("A", "B"),
) -> DataFrame:
    """Return the clients whose best phone is in `classes`, sorted by descending score."""
    return queue_best_phone(spark, data_dir, settings).filter(
        queues.is_in_classes(classes)
    )


def phone_gap(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    min_gap: float = 0.30,
) -> DataFrame:
    """Find clients whose best phone outscores the second best by more than `min_gap`.

    A fallback phone is rarely worth dialing for these clients.
    """
    return queues.find_large_score_gaps(
        read_pair_metrics(spark, data_dir, settings), settings, min_gap
    )


def capacity_queues(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    cutoffs: Mapping[str, int] = CAPACITY_CUTOFFS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish one queue per staffing level, with a higher score cutoff for fewer agents."""
    best_pairs = scoring.get_best_pairs(
        read_pair_metrics(spark, data_dir, settings), settings
    )
    queue_entries = queues.build_capacity_queues(best_pairs, cutoffs)
    output = get_run_output(spark, output_dir, settings)
    return output.publish_lists(queue_entries, "capacity_level", "queue_position")


def message_priority_queue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    contact_weight: float = 0.5,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish one send list per product, ranked by combined contact score and purchase propensity.

    The contact score is weighted by `contact_weight` and propensity by `1 - contact_weight`.
    """
    best_pairs = scoring.get_best_pairs(
        read_pair_metrics(spark, data_dir, settings), settings
    )
    enriched = scoring.with_client_code(
        best_pairs, read_table(spark, data_dir, "client_register")
    )
    propensity = queues.get_latest_propensity(
        read_table(spark, data_dir, "product_propensity"), settings
    )
    send_lists = queues.build_send_lists(enriched, propensity, contact_weight)
    return get_run_output(spark, output_dir, settings).publish_lists(
        send_lists, "product", "send_position"
    )


def dialer_feed_delta(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    days_back: int = 7,
    classes: Sequence[str] = ("A", "B", "C"),
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the dialer list's changes from `days_back` days ago to the start of the run date."""
    if days_back < 1:
        raise ValueError(f"days_back must be at least 1, got {days_back}")
    snapshot_dates = [settings.run_date - timedelta(days=days_back), settings.run_date]
    pairs = snapshots.build_pair_snapshots(
        read_outcomes(spark, data_dir, settings), settings, snapshot_dates
    )
    best_pairs = scoring.get_best_pairs(pairs, settings, snapshots.SNAPSHOT_CLIENT_KEYS)
    changes = queues.diff_best_phone_lists(best_pairs, *snapshot_dates, classes)
    return get_run_output(spark, output_dir, settings).publish(changes)


def mailing_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score newly loaded mailings, including phones and clients with no call history."""
    entries = read_table(spark, data_dir, "mailing_entries")
    return mailings.score_entries(
        entries, read_pair_metrics(spark, data_dir, settings), settings
    )


def campaign_dial_lists(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    cutoffs: Mapping[str, int] = CAPACITY_CUTOFFS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish one dial list per campaign from its mailings, applying its staffing level's cutoff."""
    campaigns = read_table(spark, data_dir, "campaigns")
    entries = mailing_scores(spark, data_dir, settings)
    dial_lists = mailings.dial_lists(entries, campaigns, cutoffs)
    output = get_run_output(spark, output_dir, settings)
    return output.publish_lists(dial_lists, "campaign_id", "list_position")


def alternative_channel_queue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    voice_class: str = "C",
) -> DataFrame:
    """Suggest a message channel and phone for clients whose best voice score is in `voice_class`."""
    messages = read_table(spark, data_dir, "message_log")
    pairs = channels.channel_pairs(
        read_outcomes(spark, data_dir, settings), messages, settings
    )
    scored = scoring.score_pairs(pairs, settings, channels.CHANNEL_CLIENT_KEYS)
    return channels.message_alternatives(scored, voice_class)


def conflict_free_queue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign one phone per client so that no household or switchboard is dialed twice in a run."""
    ranked = scoring.rank_pairs(read_pair_metrics(spark, data_dir, settings), settings)
    return matching.assign_numbers(ranked)
