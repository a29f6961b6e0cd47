"""The user report: raw events -> device presence -> daily and weekly active and new devices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from belated.constants import DAILY, MAX_LAG_DAYS, WEEKLY
from belated.functions.dates import as_date, monday_of, sunday_of
from belated.operators.events import drop_late, project_events, window_bounds
from belated.operators.users import active_by_market, device_presence, order_report, period_counts


def presence_rows(events: DataFrame, max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """Raw events to user-store rows: distinct (event day, device, arrival day) of kept events."""
    return device_presence(drop_late(project_events(events), max_lag))


def _between(lo: dt.date, hi: dt.date, rlo: dt.date, rhi: dt.date) -> Column:
    return (F.col("date").between(as_date(lo), as_date(hi))
            & F.col("received_date").between(as_date(rlo), as_date(rhi)))


def user_report(presence: DataFrame, start, end=None, *, distinct_devices: bool = False, keep_empty: bool = False,
                full_history: bool = False, whole_weeks: bool = False, max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """Daily and weekly active and new devices for arrival days ``start``..``end``, sorted.

    Defaults reproduce the published report: daily active counts a device once
    per arrival day, "new" means first seen inside the window, a period without
    a new device is absent, and the weeks at the window's ends are partial.
    Each option corrects one of these:

    * ``distinct_devices``: daily active counts each device once per day;
    * ``keep_empty``: periods without a new device stay, with 0 new;
    * ``full_history``: new means first seen anywhere in ``presence``;
    * ``whole_weeks``: weekly rows cover whole Monday-to-Sunday weeks.
    """
    lo, hi, rlo, rhi = window_bounds(start, end if end is not None else start, max_lag)
    inside = _between(lo, hi, rlo, rhi)
    if not whole_weeks:
        return order_report(period_counts(presence, inside, (DAILY, WEEKLY), distinct_devices, keep_empty, full_history))
    wlo, whi = monday_of(lo), sunday_of(hi)
    weeks = _between(wlo, whi, wlo, whi + dt.timedelta(days=max_lag))
    daily = period_counts(presence, inside, (DAILY,), distinct_devices, keep_empty, full_history)
    weekly = period_counts(presence, weeks, (WEEKLY,), distinct_devices, keep_empty, full_history)
    return order_report(daily.unionByName(weekly))


def user_report_all(presence: DataFrame, distinct_devices: bool = False, keep_empty: bool = False) -> DataFrame:
    """The user report over a whole store with no window, so new means first seen ever.

    ``distinct_devices`` and ``keep_empty`` correct the daily count and empty
    periods as in :func:`user_report`.
    """
    return order_report(period_counts(presence, F.lit(True), (DAILY, WEEKLY), distinct_devices, keep_empty))


def user_report_from_events(events: DataFrame, start, end=None, max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """The user report computed straight from raw events, with no stored user store."""
    return user_report(presence_rows(events, max_lag), start, end, max_lag=max_lag)


def user_report_by_market(events: DataFrame, max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """Active and new devices per day and week, by country and OS with totals, over all kept events."""
    return active_by_market(drop_late(project_events(events), max_lag))
