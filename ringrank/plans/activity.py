"""Jobs that report on dialing activity: campaigns, call times, seat load and repeat attempts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ringrank.operators import campaigns, hours, survival
from ringrank.plans.common import read_calls, read_outcomes
from ringrank.settings import DEFAULTS, Period, Settings, start_of_day
from ringrank.sources.tables import read_table


def campaign_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report calls, answers and right-party contacts per mailing, per campaign and overall."""
    campaigns_df = read_table(spark, data_dir, "campaigns")
    return campaigns.funnel(read_outcomes(spark, data_dir, settings), campaigns_df)


def campaign_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which campaigns called the same clients within the fatigue window."""
    return campaigns.audience_overlap(
        read_outcomes(spark, data_dir, settings), settings
    )


def seat_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the number of agents on calls per hour, from the `since` date through the run date."""
    end = start_of_day(settings.run_date + timedelta(days=1))
    period = Period(start_of_day(settings.since.date()), end)
    return hours.hourly_seat_load(read_table(spark, data_dir, "call_log"), period)


def best_hour(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the hour of day with the highest answer rate for each client."""
    return hours.best_hours(read_calls(spark, data_dir, settings))


def hour_weekday_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report answer rates by client profile, weekday and hour for shift planning."""
    return hours.weekly_pattern(read_outcomes(spark, data_dir, settings))


def contact_survival(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the probability of a first right-party contact at each successive attempt."""
    return survival.compute_first_contact_hazard(
        read_outcomes(spark, data_dir, settings)
    )
