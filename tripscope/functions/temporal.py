"""Calendar functions over wall-clock trip times."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_of(ts: Column) -> Column:
    """Hour of day, 0 to 23, of a wall-clock timestamp."""
    return F.hour(ts).cast("int")


def weekday_of(ts: Column) -> Column:
    """Day of the week of the calendar date, Monday 0 to Sunday 6."""
    return F.weekday(F.to_date(ts)).cast("int")


def on_days(ts: Column, days: Iterable[int]) -> Column:
    """True when the calendar date of ``ts`` falls on one of ``days`` (Monday 0)."""
    return weekday_of(ts).isin(sorted(set(days)))


def in_hours(hour: Column, hours: Iterable[int]) -> Column:
    """True when ``hour`` is one of ``hours``; order and repeats do not matter."""
    return hour.isin(sorted(set(int(h) for h in hours)))
