"""Calendar arithmetic on dates and ``timestamp_ntz``, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; a plain literal would be read in the local time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Convert ``duration`` to a day-time interval that can be added to a timestamp."""
    return F.make_dt_interval(secs=F.lit(duration.total_seconds()))


def month_of(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def week_of(timestamp: Column) -> Column:
    """Return the date of the Monday that starts the week."""
    return F.trunc(timestamp.cast("date"), "week")


def midnight_of(date_col: Column) -> Column:
    """Return the start of the day as a ``timestamp_ntz``."""
    return date_col.cast("date").cast("timestamp_ntz")


def hour_of(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return midnight_of(timestamp) + F.make_dt_interval(hours=F.hour(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal."""
    return (end - start).cast("decimal(18,6)")
