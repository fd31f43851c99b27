"""Calendar bucketing for UTC timestamps stored without a time zone. Independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(timestamp: Column) -> Column:
    """Return the date of a timestamp."""
    return timestamp.cast("date")


def week_of(timestamp: Column) -> Column:
    """Return the Monday on or before a timestamp."""
    return F.trunc(day_of(timestamp), "week")


def hour_of(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.day(timestamp),
        F.hour(timestamp),
        F.lit(0),
        F.lit(0),
    )


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per date between the ``start`` and ``end`` timestamps, inclusive."""
    return F.explode(F.sequence(day_of(start), day_of(end)))
