"""Time bucketing on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned period of ``seconds`` holding ``ts``."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def shift(ts: Column, seconds: float) -> Column:
    """``ts`` moved by a whole number of microseconds."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(round(seconds * MICROS_PER_SECOND))))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
