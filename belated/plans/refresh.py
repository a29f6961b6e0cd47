"""Incremental refresh and full rebuild of both reports over Parquet stores.

Layout: the raw events are a table with a ``received_date`` column, or one plain
folder per arrival day (``day_folders=True``); the feature and user stores are
partitioned by ``received_date``.  A store's arrival days are replaced as whole
partitions, and a rerun after a stop repairs them.  Published reports, and stores
that are rebuilt, are written as new versions that become current in one last step
(:mod:`belated.sources.versions`), so a failed or stopped run leaves the old rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from belated import schemas
from belated.constants import DAILY, MAX_LAG_DAYS, WEEKLY
from belated.functions.dates import as_date, monday_of, sunday_of, to_day
from belated.operators.users import order_report, repaired_report
from belated.plans.features import feature_partials, feature_report, report_from_partials
from belated.plans.users import presence_rows, user_report, user_report_all
from belated.sources.arrivals import check_range, scan_events
from belated.sources.store import replace_partitions
from belated.sources.tables import scan_days
from belated.sources.versions import current_path, read_current, write_version

REPORT_COLUMNS = [f.name for f in schemas.EVENT_COUNT.fields if f.name != "latest"]
USER_REPORT_COLUMNS = [f.name for f in schemas.ACTIVE_USERS.fields if f.name != "latest"]


def _received_between(lo: dt.date, hi: dt.date) -> Column:
    return F.col("received_date").between(as_date(lo), as_date(hi))


# --- stores ---------------------------------------------------------------------------------------

def ingest_features(spark: SparkSession, events_path: str, store_path: str, start, end=None,
                    max_lag: int = MAX_LAG_DAYS, day_folders: bool = False) -> DataFrame:
    """Replaces the feature store's arrival days ``start``..``end`` with partials of those days' events.

    Reads only the in-range arrival days.  Days that now yield no rows are
    emptied too.  Returns the stored rows of the range.
    """
    s, e = check_range(start, end)
    store_path = current_path(spark, store_path)
    fresh = feature_partials(scan_events(spark, events_path, s, e, day_folders), max_lag=max_lag)
    replace_partitions(spark, fresh, store_path, schemas.FEATURE_PARTIALS, ["received_date"],
                       _received_between(s, e), sort_by=["date"],
                       read_range=lambda: scan_days(spark, store_path, schemas.FEATURE_PARTIALS, s, e))
    return scan_days(spark, store_path, schemas.FEATURE_PARTIALS, s, e)


def ingest_users(spark: SparkSession, events_path: str, store_path: str, start, end=None,
                  max_lag: int = MAX_LAG_DAYS, day_folders: bool = False) -> DataFrame:
    """Replaces the user store's arrival days ``start``..``end`` with those days' device presence."""
    s, e = check_range(start, end)
    store_path = current_path(spark, store_path)
    fresh = presence_rows(scan_events(spark, events_path, s, e, day_folders), max_lag=max_lag)
    replace_partitions(spark, fresh, store_path, schemas.DEVICE_PRESENCE, ["received_date"],
                       _received_between(s, e), sort_by=["date"],
                       read_range=lambda: scan_days(spark, store_path, schemas.DEVICE_PRESENCE, s, e))
    return scan_days(spark, store_path, schemas.DEVICE_PRESENCE, s, e)


# --- published reports ----------------------------------------------------------------------------

def feature_report_range(start, end=None, max_lag: int = MAX_LAG_DAYS) -> tuple[dt.date, dt.date]:
    """Event days a feature refresh for arrivals ``start``..``end`` restates."""
    s, e = check_range(start, end)
    return s - dt.timedelta(days=max_lag), e


def _publish(fresh: DataFrame, published_path: str, schema, in_range: Column) -> None:
    """Writes the next version of a report: ``fresh`` in range, the current rows elsewhere."""
    rest = read_current(fresh.sparkSession, published_path, schema).where(~in_range)
    rows = fresh.select(*[f.name for f in schema if f.name != "latest"], F.lit(True).alias("latest")).where(in_range)
    write_version(rest.unionByName(rows), published_path)


def publish_feature_report(spark: SparkSession, fresh: DataFrame, published_path: str, lo, hi) -> None:
    """Swaps the published feature report's rows dated ``lo``..``hi`` for ``fresh`` (flagged latest)."""
    _publish(fresh, published_path, schemas.EVENT_COUNT, F.col("date").between(as_date(to_day(lo)), as_date(to_day(hi))))


def user_rows_in_range(lo: dt.date, hi: dt.date | None, weekly_lo: dt.date | None = None) -> Column:
    """Daily rows dated ``lo``..``hi`` and weekly rows dated from the Monday of ``lo`` (or
    ``weekly_lo``) to ``hi``; ``hi=None`` leaves the range open at the top."""
    wlo = weekly_lo or monday_of(lo)

    def dated(low: dt.date) -> Column:
        c = F.col("date") >= as_date(low)
        return c if hi is None else c & (F.col("date") <= as_date(hi))
    return (((F.col("duration") == F.lit(DAILY)) & dated(lo))
            | ((F.col("duration") == F.lit(WEEKLY)) & dated(wlo)))


def publish_user_report(spark: SparkSession, fresh: DataFrame, published_path: str, in_range: Column) -> None:
    """Swaps the published user report's rows matching ``in_range`` for ``fresh`` (flagged latest)."""
    _publish(fresh, published_path, schemas.ACTIVE_USERS, in_range)


# --- daily update ---------------------------------------------------------------------------------

def refresh_features(spark: SparkSession, events_path: str, store_path: str, published_path: str,
                     start, end=None, max_lag: int = MAX_LAG_DAYS, day_folders: bool = False,
                     **report_options) -> DataFrame:
    """The daily feature update: ingest arrivals ``start``..``end``, then restate the event days
    they can change in the published report.  An ingest error stops before publishing.

    ``report_options`` are those of :func:`belated.plans.features.report_from_partials`.
    """
    s, e = check_range(start, end)
    ingest_features(spark, events_path, store_path, s, e, max_lag, day_folders)
    lag = dt.timedelta(days=max_lag)
    store = scan_days(spark, current_path(spark, store_path), schemas.FEATURE_PARTIALS, s - lag, e + lag)
    lo, hi = feature_report_range(s, e, max_lag)
    publish_feature_report(spark, feature_report(store, s, e, max_lag=max_lag, **report_options), published_path,
                           lo, hi)
    return read_current(spark, published_path, schemas.EVENT_COUNT)


def refresh_users(spark: SparkSession, events_path: str, store_path: str, published_path: str,
                  start, end=None, max_lag: int = MAX_LAG_DAYS, day_folders: bool = False,
                  **report_options) -> DataFrame:
    """The daily user update: ingest arrivals ``start``..``end``, then restate the days from
    ``start - max_lag`` and the weeks from that day's Monday, through ``end``.

    ``report_options`` are those of :func:`belated.plans.users.user_report`.
    With ``full_history`` and ``whole_weeks`` on, refreshing every arrival day
    in order leaves the same table as a rebuild with the same options.
    """
    s, e = check_range(start, end)
    ingest_users(spark, events_path, store_path, s, e, max_lag, day_folders)
    lo = s - dt.timedelta(days=max_lag)
    if report_options.get("full_history"):
        store = read_current(spark, store_path, schemas.DEVICE_PRESENCE)
    elif report_options.get("whole_weeks"):
        store = scan_days(spark, current_path(spark, store_path), schemas.DEVICE_PRESENCE, monday_of(lo),
                          sunday_of(e) + dt.timedelta(days=max_lag))
    else:
        store = scan_days(spark, current_path(spark, store_path), schemas.DEVICE_PRESENCE, lo,
                          e + dt.timedelta(days=max_lag))
    publish_user_report(spark, user_report(store, s, e, max_lag=max_lag, **report_options), published_path,
                        user_rows_in_range(lo, e))
    return read_current(spark, published_path, schemas.ACTIVE_USERS)


def backfill_users(spark: SparkSession, events_path: str, store_path: str, published_path: str,
                   start, end=None, max_lag: int = MAX_LAG_DAYS, day_folders: bool = False) -> DataFrame:
    """Re-ingests arrivals ``start``..``end`` late and restates the user report through the newest
    stored day, since a backfill can move first-seen dates anywhere after it.

    Uses the corrected rules (distinct daily devices, empty periods kept, new
    meaning first seen ever, whole weeks), under which a restatement agrees
    with a rebuild.
    """
    s, e = check_range(start, end)
    ingest_users(spark, events_path, store_path, s, e, max_lag, day_folders)
    store = read_current(spark, store_path, schemas.DEVICE_PRESENCE)
    newest = store.agg(F.max("date")).first()[0]
    newest = max(to_day(newest), e) if newest is not None else e
    fresh = user_report(store, s, newest, distinct_devices=True, keep_empty=True, full_history=True,
                        whole_weeks=True, max_lag=max_lag)
    lo = s - dt.timedelta(days=max_lag)
    publish_user_report(spark, fresh, published_path, user_rows_in_range(lo, None))
    return read_current(spark, published_path, schemas.ACTIVE_USERS)


def repair_users(spark: SparkSession, store_path: str, published_path: str, distinct_devices: bool = False,
                 keep_empty: bool = False) -> DataFrame:
    """Restates the days and weeks of the published user report that stopped runs left flagged, doubled or missing.

    They are taken from the report over the whole user store, with the options of
    :func:`belated.plans.users.user_report_all`; sound periods keep their rows.  The repaired
    report becomes current in one step, and repairing it again changes nothing.
    """
    store = read_current(spark, store_path, schemas.DEVICE_PRESENCE)
    published = read_current(spark, published_path, schemas.ACTIVE_USERS)
    write_version(repaired_report(published, user_report_all(store, distinct_devices, keep_empty)), published_path)
    return read_current(spark, published_path, schemas.ACTIVE_USERS)


def _progress(spark: SparkSession, progress_path: str) -> set[dt.date]:
    try:
        done = spark.read.schema("day date").parquet(progress_path).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return set()
        raise
    return {r.day for r in done}


def run_daily(spark: SparkSession, update, days: Iterable, progress_path: str) -> None:
    """Runs ``update(day)`` once per day in order, as a scheduler would.

    Each finished day is recorded under ``progress_path``; a rerun after a stop
    skips finished days and resumes at the first unfinished one.
    """
    done = _progress(spark, progress_path)
    for day in sorted(to_day(d) for d in days):
        if day in done:
            continue
        update(day)
        spark.createDataFrame([(day,)], "day date").write.mode("append").parquet(progress_path)


# --- full rebuild ---------------------------------------------------------------------------------

def rebuild_features(spark: SparkSession, events_path: str, store_path: str, published_path: str,
                     max_lag: int = MAX_LAG_DAYS, day_folders: bool = False, **report_options) -> DataFrame:
    """Rebuilds the feature store from every arrival day in one scan, then the whole report,
    with the options of :func:`refresh_features`."""
    partials = feature_partials(scan_events(spark, events_path, day_folders=day_folders), max_lag=max_lag)
    write_version(partials, store_path, ["received_date"], ["date"])
    store = read_current(spark, store_path, schemas.FEATURE_PARTIALS)
    report = report_from_partials(store, **report_options).select(*REPORT_COLUMNS, F.lit(True).alias("latest"))
    write_version(report, published_path)
    return read_current(spark, published_path, schemas.EVENT_COUNT).select(*REPORT_COLUMNS)


def rebuild_users(spark: SparkSession, events_path: str, store_path: str, published_path: str,
                  max_lag: int = MAX_LAG_DAYS, day_folders: bool = False, distinct_devices: bool = False,
                  keep_empty: bool = False) -> DataFrame:
    """Rebuilds the user store from every arrival day in one scan, then the whole report,
    in which new means first seen ever and all weeks are whole."""
    presence = presence_rows(scan_events(spark, events_path, day_folders=day_folders), max_lag)
    write_version(presence, store_path, ["received_date"], ["date"])
    store = read_current(spark, store_path, schemas.DEVICE_PRESENCE)
    report = user_report_all(store, distinct_devices, keep_empty).select(*USER_REPORT_COLUMNS, F.lit(True).alias("latest"))
    write_version(report, published_path)
    return order_report(read_current(spark, published_path, schemas.ACTIVE_USERS).select(*USER_REPORT_COLUMNS))
