"""Scans of raw events by arrival day.

Two layouts are supported:

* an event table with a ``received_date`` column (a Parquet file, or folders
  partitioned as ``received_date=YYYY-MM-DD``): the arrival-day range becomes a
  pushed-down filter and prunes folders or row groups;
* a landing area with one plain folder per arrival day, ``<root>/YYYY-MM-DD/``,
  possibly with nested subfolders: one scan over a glob of the existing day
  folders, with the arrival day taken from each file's path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from belated import schemas
from belated.functions.dates import as_date, to_day
from belated.sources.tables import path_exists


def check_range(start, end=None) -> tuple[dt.date, dt.date]:
    """Typed (start, end) with ``end`` defaulting to ``start``; a start after the end is an error."""
    s = to_day(start)
    e = to_day(end) if end is not None else s
    if s > e:
        raise ValueError(f"start {s} is after end {e}")
    return s, e


def scan_arrivals(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Raw events whose arrival day is in ``start``..``end`` (inclusive), all columns, declared types.

    With no ``start`` every arrival day is read.  Nothing but the arrival day
    is filtered: repeated, undated and malformed rows pass through.
    """
    events = spark.read.schema(schemas.APP_EVENTS).parquet(path)
    if start is None:
        return events
    s, e = check_range(start, end)
    return events.where(F.col("received_date").between(as_date(s), as_date(e)))


def _day_glob(root: str, start: dt.date | None, end: dt.date | None) -> str:
    if start is None:
        return f"{root}/[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
    days = [(start + dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]
    return f"{root}/{{{','.join(days)}}}"


def scan_arrival_folders(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Raw events of a landing area with one folder per arrival day, in one scan.

    Reads the existing day folders in ``start``..``end`` (every day folder when
    ``start`` is None); a missing day is no error, a missing root is.  Files may sit in nested
    subfolders of a day.  ``received_date`` is stamped from the day folder name.
    """
    root = root.rstrip("/")
    s, e = check_range(start, end) if start is not None else (None, None)
    if not path_exists(spark, root):
        raise FileNotFoundError(f"no landing area at {root}")
    # File paths come URL-encoded, so the root is compared in that form.
    root_path = spark._jvm.org.apache.hadoop.fs.Path(root).toUri().getRawPath()
    day_pattern = "\\Q" + root_path + "\\E/(\\d{4}-\\d{2}-\\d{2})/"
    try:
        files = (spark.read.schema(schemas.LANDED_EVENTS).option("recursiveFileLookup", "true")
                 .parquet(_day_glob(root, s, e)))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schemas.APP_EVENTS)
    # A folder named like a date that is not one (2024-13-45) gives a null day, not an error.
    day_text = F.regexp_extract(F.col("_metadata.file_path"), day_pattern, 1)
    stamped = files.withColumn("received_date", F.try_to_date(day_text, "yyyy-MM-dd"))
    return stamped.select(*schemas.APP_EVENTS.fieldNames())


def scan_events(spark: SparkSession, path: str, start=None, end=None, day_folders: bool = False) -> DataFrame:
    """Raw events of the given arrival days from either layout: a table, or plain ``day_folders``."""
    scan = scan_arrival_folders if day_folders else scan_arrivals
    return scan(spark, path, start, end)
