"""Trip timing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``; null when either is null."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", s, e)


def truncated_minutes(seconds: Column) -> Column:
    """Whole minutes, truncated toward zero, of a whole-second difference."""
    return F.try_divide(seconds - (seconds % 60), F.lit(60)).cast("long")


def exact_minutes(seconds: Column) -> Column:
    """Minutes as a double from whole seconds."""
    return seconds.cast("double") / F.lit(60.0)


def seconds_from_minutes(minutes: Column) -> Column:
    """Recover whole seconds from minutes computed as seconds / 60."""
    return F.round(minutes * F.lit(60.0)).cast("long")
