"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    trunc,
    unix_micros,
    unix_seconds,
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return a timestamp's tumbling window index since the epoch, for a period of whole seconds."""
    return floor(unix_seconds(timestamp) / period.total_seconds())


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        to_period_index(timestamp, timedelta(days=1)).cast("int")
    )


def to_utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return trunc(to_utc_date(timestamp), "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact time from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / 1e6
