"""Wall-clock (TIMESTAMP_NTZ) arithmetic that is independent of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringrank.settings import Period, start_of_day

# Maximum number of time range predicates to push down to a scan.
_MAX_RANGES = 16


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. `F.lit` would create an instant in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def interval_lit(duration: timedelta) -> Column:
    """Return an interval literal that can be added to TIMESTAMP_NTZ values."""
    return F.expr(f"INTERVAL '{duration.total_seconds():f}' SECOND")


def is_in_period(column: str, period: Period) -> Column:
    """Check whether a timestamp is within the period (start inclusive, end exclusive)."""
    return (F.col(column) >= timestamp_ntz_lit(period.start)) & (
        F.col(column) < timestamp_ntz_lit(period.end)
    )


def is_on_dates(column: str, dates: Collection[date | None]) -> Column:
    """Check whether a timestamp is on one of `dates`, using range predicates for file skipping."""
    days = sorted(day for day in dates if day)
    consecutive_groups = groupby(
        enumerate(days), lambda item: item[1].toordinal() - item[0]
    )
    date_ranges = [[day for _, day in group] for _, group in consecutive_groups]
    in_range = F.lit(False)
    for date_range in date_ranges if len(date_ranges) <= _MAX_RANGES else [days]:
        range_end = datetime.combine(date_range[-1], time.max)
        in_range |= F.col(column).between(
            timestamp_ntz_lit(start_of_day(date_range[0])), timestamp_ntz_lit(range_end)
        )
    if days:
        # Use SQL because `F.lit` fails on dates before the year 1000, which clock resets produce.
        date_literals = ", ".join(f"DATE '{day}'" for day in days)
        in_range &= F.expr(f"to_date({column}) IN ({date_literals})")
    return in_range | F.isnull(column) & F.lit(None in dates)


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would shift hours that fall in a DST gap."""
    day_start = f"CAST(to_date({column}) AS TIMESTAMP_NTZ)"
    return F.expr(f"{day_start} + make_dt_interval(0, hour({column}))")


def epoch_day(column: str) -> Column:
    """Return a timestamp's date as the number of days since 1970-01-01."""
    return F.expr(f"unix_date(to_date({column}))")


def date_to_epoch_day(day: date) -> int:
    """Convert a Python date to days since 1970-01-01, matching `epoch_day`."""
    return (day - date(1970, 1, 1)).days
