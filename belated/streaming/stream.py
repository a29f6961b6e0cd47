"""Streaming readers, micro-batch handlers and a runner."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from belated import schemas
from belated.constants import DAILY, MAX_LAG_DAYS, PRODUCT_KEYS, TOKEN_SEPARATOR, WEEKLY
from belated.functions.dates import as_date, monday_of, week_start
from belated.operators.users import PRESENCE_KEYS
from belated.plans.features import feature_partials, report_from_partials
from belated.plans.users import presence_rows
from belated.sources.store import replace_partitions

BATCH = "batch_id"

# Per-batch changes of a device's first event day, kept by the stream user report.
FIRST_SEEN = T.StructType([T.StructField("f_device_id", T.StringType()), T.StructField("first_date", T.DateType())])


def with_batch(schema: T.StructType) -> T.StructType:
    """A store schema plus the micro-batch id folder level."""
    return T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])


def event_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw events streaming in from a landing area with one ``received_date=`` folder per arrival day."""
    reader = spark.readStream.schema(schemas.APP_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def read_store(spark: SparkSession, path: str, schema: T.StructType, arrivals: Iterable | None = None,
               batch_id: int | None = None) -> DataFrame:
    """A stream store with its batch ids; empty before the first batch lands.

    With ``arrivals`` only those arrival-day folders are listed and read, so a
    micro-batch's work does not grow with the number of batches stored.  With
    ``batch_id`` instead, only the rows which that micro-batch added.
    """
    full = with_batch(schema)
    target = path
    if arrivals is not None:
        days = sorted(set(arrivals))
        if not days:
            return spark.createDataFrame([], full)
        target = f"{path}/received_date={{{','.join(d.isoformat() for d in days)}}}"
    elif batch_id is not None:
        target = f"{path}/received_date=*/{BATCH}={batch_id}"
    try:
        return spark.read.schema(full).option("basePath", path).parquet(target).select(*full.fieldNames())
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], full)


def _write_batch(df: DataFrame, store: str, batch_id: int) -> None:
    # Leaves received_date=D/batch_id=N: a replay of the same batch replaces exactly its earlier attempt.
    # Most bytes are product and device ids in hex digits, which zstd shortens and the default codec does not.
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy("received_date", BATCH).parquet(store))


def _values(df: DataFrame, col: str) -> list:
    # Distinct days touched by one micro-batch: bounded by the days one arrival can reach.
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def _dates_in(col: str, days: Iterable) -> Column:
    return F.col(col).isin([as_date(d) for d in days])


def _arrivals_for(days: list, max_lag: int, span: int = 0) -> list[dt.date]:
    """Arrival days that can hold rows of the given event days (or of weeks ``span`` days long)."""
    lo, hi = min(days), max(days) + dt.timedelta(days=span + max_lag)
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


class FeatureStoreUpdate:
    """``foreachBatch`` handler: appends each batch's partials; optionally restates the report.

    With ``report`` set, the feature report rows of every event day the batch
    touched are recomputed from all stored partials of those days (read from
    the arrival partitions that can hold them) and swapped in.
    """

    def __init__(self, store: str, report: str | None = None, keys: Iterable[str] = PRODUCT_KEYS,
                 sep: str = TOKEN_SEPARATOR, max_lag: int = MAX_LAG_DAYS):
        self.store, self.report, self.keys, self.sep, self.max_lag = store, report, tuple(keys), sep, max_lag

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_batch(feature_partials(batch, self.keys, self.sep, self.max_lag), self.store, batch_id)
        if self.report is None:
            return
        # Read back from the store, so that a large batch need not be kept in memory beside the work on it.
        days = _values(read_store(spark, self.store, schemas.FEATURE_PARTIALS, batch_id=batch_id), "date")
        if not days:
            return
        stored = read_store(spark, self.store, schemas.FEATURE_PARTIALS,
                            _arrivals_for(days, self.max_lag)).where(_dates_in("date", days))
        fresh = report_from_partials(stored.drop(BATCH))
        replace_partitions(spark, fresh, self.report, schemas.FEATURE_REPORT, ["date"], _dates_in("date", days))


def _null_safe(left: DataFrame, right: DataFrame, keys: Iterable[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


class PresenceStoreUpdate:
    """``foreachBatch`` handler: appends each batch's new presence rows to the user store.

    A row already stored by an earlier batch is not added again, so the store
    stays distinct however often an upload is repeated.  Optionally restates
    the daily active table and the user report for the periods the batch
    changes; the report keeps a ``first_seen`` table of (device, first day)
    changes per batch, so new-device counts never rescan the presence store.
    """

    def __init__(self, store: str, daily: str | None = None, report: str | None = None,
                 first_seen: str | None = None, max_lag: int = MAX_LAG_DAYS):
        if report is not None and first_seen is None:
            raise ValueError("a stream user report needs a first_seen table location")
        self.store, self.daily, self.report, self.first_seen, self.max_lag = store, daily, report, first_seen, max_lag

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = presence_rows(batch, self.max_lag).persist()
        try:
            self._update(spark, rows, batch_id)
        finally:
            rows.unpersist()

    def _update(self, spark: SparkSession, rows: DataFrame, batch_id: int) -> None:
        arrivals = _values(rows, "received_date")
        if not arrivals:
            return
        earlier = read_store(spark, self.store, schemas.DEVICE_PRESENCE, arrivals).where(
            F.col(BATCH) < F.lit(batch_id))
        new = rows.join(earlier, _null_safe(rows, earlier, PRESENCE_KEYS), "left_anti").persist()
        try:
            _write_batch(new, self.store, batch_id)
            touched = _values(new, "date")
            if not touched:
                return
            if self.daily is not None:
                self._restate_daily(spark, touched)
            if self.report is not None:
                self._restate_report(spark, new, batch_id, touched)
        finally:
            new.unpersist()

    def _restate_daily(self, spark: SparkSession, touched: list) -> None:
        store = read_store(spark, self.store, schemas.DEVICE_PRESENCE, _arrivals_for(touched, self.max_lag))
        counts = (store.where(_dates_in("date", touched)).groupBy("date")
                  .agg(F.count(F.lit(1)).alias("active_users_count")))
        schema = T.StructType([schemas.USER_REPORT["date"], schemas.USER_REPORT["active_users_count"]])
        replace_partitions(spark, counts, self.daily, schema, ["date"], _dates_in("date", touched))

    def _restate_report(self, spark: SparkSession, new: DataFrame, batch_id: int, touched: list) -> None:
        # First days only move earlier.  Record, per batch, the devices whose first day
        # appeared or moved; the day a device left loses one new device.
        firsts = read_store(spark, self.first_seen, FIRST_SEEN)
        prior = (firsts.where(F.col(BATCH) < F.lit(batch_id)).groupBy("f_device_id")
                 .agg(F.min("first_date").alias("p")))
        mins = new.groupBy("f_device_id").agg(F.min("date").alias("d"))
        joined = mins.join(prior, _null_safe(mins, prior, ["f_device_id"]), "left")
        changed = joined.where(F.col("p").isNull() | (F.col("d") < F.col("p"))).select(
            mins["f_device_id"], F.col("d"), F.col("p")).persist()
        try:
            (changed.select("f_device_id", F.col("d").alias("first_date"), F.lit(batch_id).cast("bigint").alias(BATCH))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH)
             .parquet(self.first_seen))
            days = sorted(set(touched) | set(_values(changed, "p")))
        finally:
            changed.unpersist()
        weeks = sorted({monday_of(d) for d in days})
        current = (read_store(spark, self.first_seen, FIRST_SEEN).groupBy("f_device_id")
                   .agg(F.min("first_date").alias("first_date")))
        current = current.select("f_device_id", "first_date", week_start("first_date").alias("first_week"))
        rows = read_store(spark, self.store, schemas.DEVICE_PRESENCE,
                          _arrivals_for(weeks, self.max_lag, span=6)).select(*PRESENCE_KEYS)
        daily_active = rows.where(_dates_in("date", days)).groupBy("date").agg(
            F.count(F.lit(1)).alias("active_users_count"))
        daily_new = current.where(_dates_in("first_date", days)).groupBy(F.col("first_date").alias("date")).agg(
            F.count(F.lit(1)).alias("new_users_count"))
        weekly_rows = rows.select(week_start("date").alias("date"), "f_device_id").where(_dates_in("date", weeks))
        weekly_active = weekly_rows.distinct().groupBy("date").agg(F.count(F.lit(1)).alias("active_users_count"))
        weekly_new = current.where(_dates_in("first_week", weeks)).groupBy(F.col("first_week").alias("date")).agg(
            F.count(F.lit(1)).alias("new_users_count"))
        fresh = (daily_active.join(daily_new, "date").select("date", F.lit(DAILY).alias("duration"),
                                                            "active_users_count", "new_users_count")
                 .unionByName(weekly_active.join(weekly_new, "date").select(
                     "date", F.lit(WEEKLY).alias("duration"), "active_users_count", "new_users_count")))
        in_range = (((F.col("duration") == F.lit(DAILY)) & _dates_in("date", days))
                    | ((F.col("duration") == F.lit(WEEKLY)) & _dates_in("date", weeks)))
        replace_partitions(spark, fresh, self.report, schemas.USER_REPORT, ["duration", "date"], in_range)


def current_partials(spark: SparkSession, store: str) -> DataFrame:
    """The stream-maintained feature store merged to one count per partial key."""
    keys = [f.name for f in schemas.FEATURE_PARTIALS.fields if f.name != "count"]
    return (read_store(spark, store, schemas.FEATURE_PARTIALS).groupBy(*keys)
            .agg(F.sum("count").cast("bigint").alias("count")))


def current_presence(spark: SparkSession, store: str) -> DataFrame:
    """The stream-maintained user store (distinct by construction)."""
    return read_store(spark, store, schemas.DEVICE_PRESENCE).select(*PRESENCE_KEYS)


def run_available(events: DataFrame, handler, checkpoint: str) -> None:
    """Processes everything that has landed, in micro-batches, then stops.

    Progress is kept in ``checkpoint``: a rerun after a stop resumes at the
    first unfinished batch.
    """
    query = (events.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
