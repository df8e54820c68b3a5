"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadspring.functions import ColumnOrName, as_column, floor_div

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
EPOCH_MONDAY = datetime(1970, 1, 5, tzinfo=UTC)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime to microseconds since the epoch."""
    return (value - EPOCH if isinstance(value, datetime) else value) // MICROSECOND


def shift_timestamp(time: ColumnOrName, offset: timedelta) -> Column:
    """Shift ``time`` by an exact duration, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(offset))


def micros_between(
    start: ColumnOrName | datetime, end: ColumnOrName | datetime
) -> Column:
    start, end = (
        F.lit(time) if isinstance(time, datetime) else time for time in (start, end)
    )
    return F.unix_micros(end) - F.unix_micros(start)


def period_no(
    time: ColumnOrName | datetime,
    length: timedelta,
    origin: ColumnOrName | datetime = EPOCH,
) -> Column:
    """Return the index of the period containing ``time``; period 0 starts at ``origin``."""
    return floor_div(micros_between(origin, time), to_micros(length))


def first_period_from(
    time: ColumnOrName | datetime, length: timedelta, origin: ColumnOrName | datetime
) -> Column:
    """Return the index of the first period that starts at or after ``time``."""
    return -period_no(origin, length, time)


def period_start(
    index: ColumnOrName, length: timedelta, origin: datetime = EPOCH
) -> Column:
    return F.timestamp_micros(
        as_column(index).cast("long") * to_micros(length) + to_micros(origin)
    )


def utc_hour(time: ColumnOrName) -> Column:
    return period_start(period_no(time, HOUR), HOUR)


def utc_date(time: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_no(time, DAY).cast("int"))


def utc_week_start(time: ColumnOrName) -> Column:
    """Return the start date (Monday) of the UTC week containing ``time``."""
    return date_after(EPOCH_MONDAY, period_no(time, WEEK, EPOCH_MONDAY) * 7)


def date_after(origin: datetime, days: ColumnOrName) -> Column:
    """Return the UTC date ``days`` days after ``origin``."""
    return F.date_from_unix_date((as_column(days) + (origin - EPOCH).days).cast("int"))


def as_utc(timestamp_ntz: ColumnOrName) -> Column:
    """Interpret a ``timestamp_ntz`` as a UTC timestamp."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, timestamp_ntz))
