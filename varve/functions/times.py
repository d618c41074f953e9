"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    expr,
    floor,
    lit,
    pmod,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(length: timedelta) -> int:
    """Convert a duration to microseconds."""
    return length // timedelta(microseconds=1)


def period_start(timestamp: Column | str, length: timedelta) -> Column:
    """Floor a timestamp to the start of its tumbling window, aligned to the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(length))))


def add_duration(timestamp: Column | str, length: timedelta) -> Column:
    """Add a fixed duration to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(length))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from start to end."""
    return unix_micros(end) - unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours elapsed from start to end."""
    return micros_between(start, end) / to_micros(HOUR)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from start to end, truncated to an integer."""
    return call_function("div", micros_between(start, end), lit(1_000_000))


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    return timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp),
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return to_utc_ntz(timestamp).cast("date")


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_day(timestamp), "month")


def format_seconds(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, dropping fractional seconds."""
    return substring_index(to_utc_ntz(timestamp).cast("string"), ".", 1)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, floored to whole seconds. Out-of-range values become null."""
    return when(F.abs(seconds) < 9e12, timestamp_seconds(floor(seconds)))
