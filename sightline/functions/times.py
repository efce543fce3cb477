"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    timestamp_millis,
    unix_millis,
    weekday,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
DAYS_PER_WEEK = 7


def period_index(millis: Column, period_ms: int) -> Column:
    """Return the index of the fixed-length period containing ``millis``, counted from the epoch."""
    return floor(millis / period_ms)


def millis_to_utc_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(period_index(millis, DAY_MS).cast("int"))


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC date."""
    return millis_to_utc_date(unix_millis(timestamp))


def millis_to_utc_hour(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to the UTC hour."""
    return timestamp_millis(period_index(millis, HOUR_MS) * HOUR_MS)


def truncate_to_week(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def utc_midnight_literal(day: date) -> Column:
    """Return midnight UTC on ``day`` as a timestamp literal, which allows predicate pushdown."""
    return timestamp_millis(lit((day - date(1970, 1, 1)).days * DAY_MS))


def is_on_days(column: str, days: Sequence[date]) -> Column:
    """Check whether a timestamp is on one of the UTC ``days``. The range filter is pushed down."""
    if not days:
        return lit(False)
    start = utc_midnight_literal(min(days))
    end = utc_midnight_literal(max(days) + timedelta(days=1))
    return (
        (col(column) >= start) & (col(column) < end) & to_utc_date(column).isin(*days)
    )
