"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp (an instant)."""
    return F.timestamp_millis(ms)


def utc_day_of_millis(ms: Column) -> Column:
    """The UTC calendar date of an epoch-milliseconds value."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour_of_millis(ms: Column) -> Column:
    """The epoch-milliseconds value truncated to its UTC hour, as a timestamp."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(MS_PER_HOUR)))


def utc_stamp(ts: Column) -> Column:
    """A timestamp written ``yyyyMMdd_HHmmss`` in UTC, whatever the session zone."""
    wall_clock = F.to_utc_timestamp(ts, F.current_timezone())
    return F.date_format(wall_clock, "yyyyMMdd_HHmmss")


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)
