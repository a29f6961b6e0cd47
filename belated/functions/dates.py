"""Day arithmetic for the two dates every event carries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F



def as_date(value) -> Column:
    """A typed date literal (or the column itself), so the planner can fold and push it down."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def to_day(value) -> dt.date:
    """A Python date from an ISO string or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def arrival_lag(received: str | Column = "received_date", day: str | Column = "date") -> Column:
    """Whole days from the event day to the arrival day; negative if dated in the future, null if undated."""
    return F.datediff(F.col(received) if isinstance(received, str) else received,
                      F.col(day) if isinstance(day, str) else day)


def week_start(day: str | Column = "date") -> Column:
    """The Monday on or before the day: the day itself on a Monday, the previous Monday on a Sunday."""
    return F.trunc(F.col(day) if isinstance(day, str) else day, "week")


def monday_of(day) -> dt.date:
    """Python counterpart of :func:`week_start`, for window bounds."""
    d = to_day(day)
    return d - dt.timedelta(days=d.weekday())


def sunday_of(day) -> dt.date:
    """The Sunday that ends the Monday-based week of the day."""
    return monday_of(day) + dt.timedelta(days=6)
