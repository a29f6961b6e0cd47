"""Jobs that maintain the stores and the published reports.

The warehouse folder's tables are the starting state and stay as they are: an
update works on copies in ``work``, a folder of the caller's, or else a fresh one
below the session's shared checkpoint folder.  Refreshes copy only the arrival days
that the report window can read.  Called again with the same ``work`` after a stop,
the day-by-day jobs go on at the first unfinished day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from belated import schemas
from belated.constants import MAX_LAG_DAYS
from belated.functions.dates import as_date
from belated.jobs.reports import REPORT_END, REPORT_START
from belated.operators.events import first_arrivals
from belated.operators.events import late_event_quarantine as quarantine_rows
from belated.plans import features as feature_plan
from belated.plans import refresh as rf
from belated.session import new_work_dir
from belated.sources.arrivals import check_range, scan_arrivals
from belated.sources.store import append_partitioned as append_rows
from belated.sources.store import day_range, write_partitioned
from belated.sources.tables import read_parquet, read_table, table_path
from belated.sources.versions import current_path, read_current, write_version

# Arrival days the backfill job re-ingests.
BACKFILL_START = "2024-02-01"
BACKFILL_END = "2024-02-07"

def _seed(spark: SparkSession, tables_dir: str, name: str, work: str, days: tuple | None = None) -> str:
    """A writable copy of a source table, or of its arrival ``days``; made once per work folder."""
    dest = f"{work}/{name}"
    if current_path(spark, dest) == dest:
        rows = read_table(spark, tables_dir, name)
        if days:
            rows = rows.where(F.col("received_date").between(as_date(days[0]), as_date(days[1])))
        stored = "received_date" in rows.columns
        write_version(rows, dest, ["received_date"] if stored else [], ["date"] if stored else [])
    return dest


def _report_days(start, end) -> tuple:
    """The arrival days that reports for arrivals ``start``..``end`` read."""
    s, e = check_range(start, end)
    lag = dt.timedelta(days=MAX_LAG_DAYS)
    return s - lag, e + lag


def _events_path(tables_dir: str) -> str:
    return table_path(tables_dir, "app_events")


def feature_ingest(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Ingests arrivals ``start``..``end`` into a new feature store; returns the rows written."""
    check_range(start, end)
    work = new_work_dir(spark, "feature_ingest")
    return rf.ingest_features(spark, _events_path(tables_dir), f"{work}/feature_partials", start, end)


def user_ingest(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Ingests arrivals ``start``..``end`` into a new user store; returns the rows written."""
    check_range(start, end)
    work = new_work_dir(spark, "user_ingest")
    return rf.ingest_users(spark, _events_path(tables_dir), f"{work}/device_presence", start, end)


def append_partitioned(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Appends fresh partials of arrivals ``start``..``end`` to the feature store, removing nothing."""
    s, e = check_range(start, end)
    work = new_work_dir(spark, "append_partitioned")
    store = _seed(spark, tables_dir, "feature_partials", work)
    append_rows(feature_plan.feature_partials(scan_arrivals(spark, _events_path(tables_dir), s, e)),
                current_path(spark, store))
    return read_current(spark, store, schemas.FEATURE_PARTIALS)


def replace_arrivals(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Replaces the feature store's arrivals ``start``..``end`` with fresh partials; returns the store."""
    check_range(start, end)
    work = new_work_dir(spark, "replace_arrivals")
    store = _seed(spark, tables_dir, "feature_partials", work)
    rf.ingest_features(spark, _events_path(tables_dir), store, start, end)
    return read_current(spark, store, schemas.FEATURE_PARTIALS)


def replace_date_range(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Swaps the published feature report's rows of the affected event days for fresh ones."""
    work = new_work_dir(spark, "replace_date_range")
    published = _seed(spark, tables_dir, "event_count", work)
    fresh = feature_plan.feature_report(read_table(spark, tables_dir, "feature_partials"), start, end)
    lo, hi = rf.feature_report_range(start, end)
    rf.publish_feature_report(spark, fresh, published, lo, hi)
    return read_current(spark, published, schemas.EVENT_COUNT)


def feature_refresh(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END,
                    landing: str | None = None, **report_options) -> DataFrame:
    """The daily feature update for arrivals ``start``..``end``; returns the published report.

    With ``landing``, the events come from its day folders (:func:`belated.sources.arrivals.scan_arrival_folders`)
    instead of the event table. ``report_options`` are those of :func:`belated.plans.refresh.refresh_features`.
    """
    check_range(start, end)
    work = new_work_dir(spark, "feature_refresh")
    store = _seed(spark, tables_dir, "feature_partials", work, _report_days(start, end))
    published = _seed(spark, tables_dir, "event_count", work)
    return rf.refresh_features(spark, landing or _events_path(tables_dir), store, published, start, end,
                               day_folders=landing is not None, **report_options)


def user_refresh(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END,
                 landing: str | None = None, **report_options) -> DataFrame:
    """The daily user update for arrivals ``start``..``end``; returns the published report.

    With ``landing``, the events come from its day folders (:func:`belated.sources.arrivals.scan_arrival_folders`)
    instead of the event table. ``report_options`` are those of :func:`belated.plans.refresh.refresh_users`.
    """
    check_range(start, end)
    work = new_work_dir(spark, "user_refresh")
    store = _seed(spark, tables_dir, "device_presence", work, _report_days(start, end))
    published = _seed(spark, tables_dir, "active_users", work)
    return rf.refresh_users(spark, landing or _events_path(tables_dir), store, published, start, end,
                            day_folders=landing is not None, **report_options)


def feature_rebuild(spark: SparkSession, tables_dir: str, landing: str | None = None, **report_options) -> DataFrame:
    """Rebuilds the feature store and the whole feature report from every arrival day.

    With ``landing``, the events come from its day folders (:func:`belated.sources.arrivals.scan_arrival_folders`)
    instead of the event table. ``report_options`` are those of :func:`belated.plans.refresh.rebuild_features`.
    """
    work = new_work_dir(spark, "feature_rebuild")
    return rf.rebuild_features(spark, landing or _events_path(tables_dir), f"{work}/feature_partials", f"{work}/event_count",
                               day_folders=landing is not None, **report_options)


def user_rebuild(spark: SparkSession, tables_dir: str, landing: str | None = None, **report_options) -> DataFrame:
    """Rebuilds the user store and the whole user report from every arrival day.

    With ``landing``, the events come from its day folders (:func:`belated.sources.arrivals.scan_arrival_folders`)
    instead of the event table. ``report_options`` are those of :func:`belated.plans.refresh.rebuild_users`.
    """
    work = new_work_dir(spark, "user_rebuild")
    return rf.rebuild_users(spark, landing or _events_path(tables_dir), f"{work}/device_presence", f"{work}/active_users",
                            day_folders=landing is not None, **report_options)


def sequential_feature_refresh(spark: SparkSession, tables_dir: str, start=REPORT_START,
                               end=REPORT_END, work: str | None = None) -> DataFrame:
    """The daily feature update run once per arrival day in order; returns the published report."""
    s, e = check_range(start, end)
    work = work or new_work_dir(spark, "sequential_feature_refresh")
    store = _seed(spark, tables_dir, "feature_partials", work, _report_days(start, end))
    published = _seed(spark, tables_dir, "event_count", work)
    events = _events_path(tables_dir)
    rf.run_daily(spark, lambda d: rf.refresh_features(spark, events, store, published, d, d),
                 day_range(s, e), f"{work}/_progress")
    return read_current(spark, published, schemas.EVENT_COUNT)


def sequential_user_refresh(spark: SparkSession, tables_dir: str, start=REPORT_START,
                            end=REPORT_END, work: str | None = None) -> DataFrame:
    """The daily user update run once per arrival day in order; returns the published report."""
    s, e = check_range(start, end)
    work = work or new_work_dir(spark, "sequential_user_refresh")
    store = _seed(spark, tables_dir, "device_presence", work, _report_days(start, end))
    published = _seed(spark, tables_dir, "active_users", work)
    events = _events_path(tables_dir)
    rf.run_daily(spark, lambda d: rf.refresh_users(spark, events, store, published, d, d),
                 day_range(s, e), f"{work}/_progress")
    return read_current(spark, published, schemas.ACTIVE_USERS)


def user_backfill(spark: SparkSession, tables_dir: str, start=BACKFILL_START, end=BACKFILL_END) -> DataFrame:
    """Re-ingests arrivals ``start``..``end`` late and restates the user report through the newest day."""
    check_range(start, end)
    work = new_work_dir(spark, "user_backfill")
    store = _seed(spark, tables_dir, "device_presence", work)
    published = _seed(spark, tables_dir, "active_users", work)
    return rf.backfill_users(spark, _events_path(tables_dir), store, published, start, end)


def repair_user_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restates the broken days and weeks of the published user report; returns the repaired report."""
    published = _seed(spark, tables_dir, "active_users", new_work_dir(spark, "repair_user_report"))
    return rf.repair_users(spark, table_path(tables_dir, "device_presence"), published)


def deduplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes each raw event once, from its first arrival, to a table partitioned by arrival day; returns it."""
    out = f"{new_work_dir(spark, 'deduplicate_events')}/app_events"
    write_partitioned(first_arrivals(read_table(spark, tables_dir, "app_events")), out, ["received_date"],
                      ["f_timestamp_day"])
    return read_parquet(spark, out, schemas.APP_EVENTS)


def late_event_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the raw events the late-data rule drops, with reasons, to their own table
    partitioned by arrival day; returns that table."""
    work = new_work_dir(spark, "late_event_quarantine")
    out = f"{work}/late_events"
    write_partitioned(quarantine_rows(read_table(spark, tables_dir, "app_events")), out, ["received_date"],
                      ["f_timestamp_day"])
    cols = [*schemas.APP_EVENTS.fieldNames(), "reason"]
    schema = T.StructType([*schemas.APP_EVENTS.fields, T.StructField("reason", T.StringType())])
    return read_parquet(spark, out, schema).select(*cols)
