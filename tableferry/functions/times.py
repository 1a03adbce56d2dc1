"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
UNDATED = "undated"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def month_label(date: Column) -> Column:
    """Format a date as ``yyyy-MM``, or return ``undated`` if it is null."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(UNDATED))
