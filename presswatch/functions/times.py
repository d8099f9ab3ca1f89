"""Run timestamps, lookback windows and time conversions. All times are UTC."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default run timestamp. Jobs never read the wall clock, so a rerun processes the same window.
DEFAULT_AS_OF = datetime(2024, 7, 15, 18, tzinfo=timezone.utc)

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Epoch seconds at which the years 1 and 10000 begin.
_FIRST_SECOND = -62_135_596_800
_END_SECOND = 253_402_300_800


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return (
        dt.replace(tzinfo=timezone.utc)
        if dt.tzinfo is None
        else dt.astimezone(timezone.utc)
    )


def run_date(as_of: datetime) -> date:
    """Return the snapshot date for a run."""
    return to_utc(as_of).date()


def next_run_day(column: str) -> Column:
    """Return the date of the first midnight at or after a timestamp."""
    return F.date_add(F.to_date(F.expr(f"{column} - INTERVAL 1 MICROSECOND")), 1)


def days_before(as_of: datetime, days: int) -> Column:
    """Subtract a number of days from `as_of`."""
    return F.lit(to_utc(as_of) - timedelta(days=days))


def months_before(as_of: datetime, months: Column) -> Column:
    """Subtract a number of calendar months from `as_of`, preserving the time of day."""
    return F.lit(to_utc(as_of)) - F.make_ym_interval(months=months)


def within_last_days(
    column: str, as_of: datetime, days: int, include_start: bool = False
) -> Column:
    """Check whether a timestamp falls in the lookback window of `days` days ending at `as_of` (exclusive)."""
    timestamp = F.col(column)
    start = days_before(as_of, days)
    return (timestamp >= start if include_start else timestamp > start) & (
        timestamp < F.lit(to_utc(as_of))
    )


def to_microseconds(duration: timedelta) -> int:
    """Return the total duration in microseconds, including days and fractional seconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(column: str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of the given width that contains a timestamp."""
    width_micros = to_microseconds(width)
    return F.expr(
        f"(unix_micros({column}) - pmod(unix_micros({column}), {width_micros})) div {width_micros}"
    )


def from_epoch(epoch_time: Column, units_per_second: int = 1) -> Column:
    """Convert epoch seconds or milliseconds to a timestamp, or null outside the years 1 to 9999."""
    in_range = (epoch_time >= _FIRST_SECOND * units_per_second) & (
        epoch_time < _END_SECOND * units_per_second
    )
    return F.timestamp_micros(
        F.when(in_range, epoch_time) * (1_000_000 // units_per_second)
    )
