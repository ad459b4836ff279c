"""Time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    trunc,
    unix_micros,
    unix_seconds,
)

# Durations in microseconds, the resolution of a Spark timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def time_bucket(timestamp: Column | str, width_micros: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / (width_micros // SECOND))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC calendar month."""
    return trunc(utc_date(timestamp), "month")
