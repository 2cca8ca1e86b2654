"""Bucket metrics into human-readable bands for dialer operators."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringrank.functions.columns import step_function
from ringrank.settings import Settings

# Minimum duration, in seconds, for a conversation to count as substantial.
SUBSTANTIAL_SECS = 60


def _assign_band(
    column: str, thresholds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Assign a label like `step_function`, but with an exclusive lower bound for the top band."""
    lower_bands = step_function(column, thresholds[1:], labels[1:])
    return F.when(F.col(column) > thresholds[0], labels[0]).otherwise(lower_bands)


def exposure_band(attempts_col: str = "attempts_phone") -> Column:
    """Classify a phone number by its call attempt count."""
    return _assign_band(
        attempts_col, (50, 21, 6), ("overworked", "high", "moderate", "low")
    )


def answer_band(rate_col: str = "answer_rate_phone") -> Column:
    """Classify a phone number by its answer rate."""
    return _assign_band(
        rate_col, (0.40, 0.20, 0.05), ("excellent", "good", "weak", "critical")
    )


def rpc_band(rate_col: str = "rpc_rate_phone") -> Column:
    """Classify a phone number's likely ownership by its right-party contact (RPC) rate."""
    labels = ("personal", "shared", "third_party_risk", "business_or_third_party")
    return _assign_band(rate_col, (0.80, 0.50, 0.20), labels)


def duration_band(seconds_col: str = "avg_connected_secs_phone") -> Column:
    """Classify a phone number by its conversation duration."""
    return step_function(
        seconds_col,
        (SUBSTANTIAL_SECS, 30, 10),
        ("substantial", "short", "brief", "hang_up"),
    )


def classify_client_profile(rate_col: str = "answer_rate_client") -> Column:
    """Classify a client by answer rate."""
    return _assign_band(
        rate_col, (0.35, 0.15, 0.05), ("receptive", "selective", "elusive", "blocker")
    )


def rest_band(layer: str, settings: Settings) -> Column:
    """Return a layer's recency band, based on days since the last call."""
    labels = ("long_rest", "moderate_rest", "recent", "very_recent")
    return step_function(f"days_since_last_{layer}", settings.recency_limits, labels)


def pressure_band(layer: str, settings: Settings) -> Column:
    """Return a layer's fatigue band, based on attempts in the last 30 days."""
    labels = ("saturated", "high", "moderate", "none")
    return step_function(
        f"attempts_30d_{layer}", settings.fatigue_limits(layer), labels
    )
