"""UTC calendar periods for timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    unix_micros,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    micros = unix_micros(timestamp)
    midnight = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date((midnight / MICROS_PER_DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month containing ``timestamp``."""
    return trunc(utc_day(timestamp), "month")


def in_utc_months(timestamp_col: str, first: date, last: date) -> Column:
    """Build a pushdown-friendly range filter for the UTC months ``first`` through ``last``."""
    next_month = (last.replace(day=1) + timedelta(days=31)).replace(day=1)
    start, end = (
        datetime(day.year, day.month, 1, tzinfo=UTC) for day in (first, next_month)
    )
    return (col(timestamp_col) >= start) & (col(timestamp_col) < end)


def within_hours(start: Column | str, end: Column | str, hours: int) -> Column:
    """Check whether ``end`` is at most ``hours`` hours after ``start``."""
    return unix_micros(end) - unix_micros(start) <= hours * MICROS_PER_HOUR
