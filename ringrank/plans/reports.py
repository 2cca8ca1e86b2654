"""Reporting jobs for scored clients and phones."""

from pyspark.sql import DataFrame, SparkSession

from ringrank.operators import linkage, reports, scoring
from ringrank.plans.common import read_outcomes, read_pair_metrics
from ringrank.settings import DEFAULTS, Settings
from ringrank.sources.tables import read_table


def class_actions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the pair count and recommended action for each score class."""
    return reports.summarize_classes(
        read_pair_metrics(spark, data_dir, settings), settings
    )


def phone_quality_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each phone to bands for attempts, answer rate, right-party rate and call duration."""
    return reports.assign_quality_bands(read_pair_metrics(spark, data_dir, settings))


def rest_pressure_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign recency and contact fatigue bands to each phone and client."""
    scored = scoring.score_pairs(read_pair_metrics(spark, data_dir, settings), settings)
    return reports.assign_recency_fatigue_bands(scored, settings)


def client_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Segment clients by answer rate into receptive, selective, elusive and blocker profiles."""
    register = read_table(spark, data_dir, "client_register")
    return reports.build_client_profiles(
        read_pair_metrics(spark, data_dir, settings), register
    )


def shared_phones(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find phones shared by multiple clients and identify the likely owner of each."""
    return reports.find_shared_phones(
        read_pair_metrics(spark, data_dir, settings), settings
    )


def shared_phone_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group clients into connected components by shared phones and total each group's calls."""
    return linkage.client_groups(read_pair_metrics(spark, data_dir, settings))


def retirement_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find phones that are no longer worth dialing and count each client's remaining phones."""
    return reports.find_unproductive_phones(
        read_outcomes(spark, data_dir, settings), settings
    )


def undialed_clients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find registered clients that are unscored because they have no calls in the scoring period."""
    calls = read_table(spark, data_dir, "call_log")
    register = read_table(spark, data_dir, "client_register")
    return reports.find_clients_without_calls(calls, register, settings)
