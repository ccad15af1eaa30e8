"""Arithmetic on ``timestamp_ntz`` values. Results are independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def timestamp_of(moment: date) -> Column:
    """Return a ``timestamp_ntz`` literal for a naive datetime, or for 00:00 on a date."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def next_midnight(moment: Column) -> Column:
    """Return 00:00 on the day after ``moment``."""
    return F.date_add(moment.cast("date"), 1).cast("timestamp_ntz")


def days_between(start: Column, end: Column) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring time of day."""
    return F.datediff(end.cast("date"), start.cast("date")).cast("bigint")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)
