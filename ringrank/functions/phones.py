"""Phone number normalization and validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_phone(phone: Column | str) -> Column:
    """Strip trailing spaces added by fixed-width fields. All other characters are significant."""
    return F.rtrim(phone)


def normalize_phone(phone: Column | str) -> Column:
    """Keep only ASCII digits and strip leading zeros so that different formats compare equal."""
    return F.ltrim(F.regexp_replace(phone, "[^0-9]+", ""), F.lit("0"))


def is_well_formed(phone: Column | str) -> Column:
    """Check whether the value is exactly 10 or 11 ASCII digits. Returns false for null."""
    return _matches(phone, r"\A[0-9]{10,11}\z")


def is_dialable(phone: Column | str) -> Column:
    """Check whether the number is well formed and not a placeholder of one repeated digit.

    Returns false for null.
    """
    return _matches(phone, r"\A([0-9])(?!\1{9,10}\z)[0-9]{9,10}\z")


def _matches(text: Column | str, pattern: str) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(pattern)), F.lit(False))
