"""Data-quality and lateness profiles of raw events, and approximate activity counts.

These guide the late-data bound and catch bad arrival days before ingest.
All are single grouped aggregations with mergeable (map-side) partial states:
counts, HyperLogLog++ sketches and quantile summaries.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from belated.constants import MAX_LAG_DAYS, PRODUCT_KEYS
from belated.functions.dates import arrival_lag, week_start
from belated.operators.events import drop_late, project_events
from belated.operators.features import PARTIAL_KEYS


def _count_when(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def arrival_lag_profile(events: DataFrame) -> DataFrame:
    """Raw events per arrival day and arrival lag (null lag for undated events)."""
    return (events.select("received_date", arrival_lag("received_date", "f_timestamp_day").alias("lag_days"))
            .groupBy("received_date", "lag_days").agg(F.count(F.lit(1)).alias("events")))


def arrival_day_quality(events: DataFrame, keys: Iterable[str] = PRODUCT_KEYS,
                        max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """One validation row per arrival day: size, what the late-data rule keeps, and defects.

    ``kept + future + too_late + undated = row_count``; ``repeated_rows`` is
    the row count minus the distinct event ids of the day.
    """
    keys = list(dict.fromkeys(keys))
    lag = arrival_lag("received_date", "f_timestamp_day")
    # A null map has no entries; say so explicitly, as legacy settings make size(null) -1.
    null_values = F.when(F.col("e_segment_map").isNull(), F.lit(0)).otherwise(
        F.size(F.map_filter("e_segment_map", lambda k, v: k.isin(keys) & v.isNull())))
    return events.groupBy("received_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        _count_when(lag.between(0, max_lag)).alias("kept_rows"),
        _count_when(lag < 0).alias("future_rows"),
        _count_when(lag > max_lag).alias("too_late_rows"),
        _count_when(F.col("f_timestamp_day").isNull()).alias("undated_rows"),
        _count_when(F.col("e_segment_map").isNull()).alias("null_map_rows"),
        F.coalesce(F.sum(null_values), F.lit(0)).cast("bigint").alias("null_value_entries"),
        (F.count(F.lit(1)) - F.count_distinct("event_id")).cast("bigint").alias("repeated_rows"),
    )


def arrival_lag_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile arrival lag per event day, over all dated rows.

    ``percentile_approx`` returns lags that occur in the data, with rank error
    at most ``1 / accuracy`` of the day's rows.
    """
    lags = events.where(F.col("f_timestamp_day").isNotNull()).select(
        F.col("f_timestamp_day").alias("date"), arrival_lag("received_date", "f_timestamp_day").alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return lags.groupBy("date").agg(q.alias("q")).select(
        "date", F.col("q")[0].cast("int").alias("lag_p50"), F.col("q")[1].cast("int").alias("lag_p90"),
        F.col("q")[2].cast("int").alias("lag_p99"))


def _approx_devices(device: Column, log_size: int) -> Column:
    # The sketch ignores nulls; all null ids together are one more device.
    any_null = F.max(F.when(device.isNull(), F.lit(1)).otherwise(F.lit(0)))
    return (F.hll_sketch_estimate(F.hll_sketch_agg(device, log_size)) + any_null).cast("double")


def approx_active(events: DataFrame, grain: str = "daily", log_size: int = 14,
                  max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """Estimated distinct active devices per event day (``daily``) or Monday week (``weekly``).

    HyperLogLog sketches of ``2**log_size`` registers, an error of about 0.8 percent by
    default: memory per group is fixed, whatever the number of devices.
    """
    kept = drop_late(project_events(events), max_lag)
    period = F.col("date") if grain == "daily" else week_start("date")
    return kept.groupBy(period.alias("date")).agg(
        _approx_devices(F.col("f_device_id"), log_size).alias("active_devices_estimate"))


def audit_store(mentions: DataFrame, stored: DataFrame) -> DataFrame:
    """Per arrival day, how far the stored partials agree with the ``mentions`` they should hold.

    A key is right if its summed stored count equals its mentions, else miscounted, missing from the store or
    unexpected there.  A day whose ingest was stored twice shows miscounted keys, and one never ingested only
    missing ones.  Both sides are summed in one aggregation, so nothing is joined.
    """
    def rows(df: DataFrame, expected: bool) -> DataFrame:
        none = F.lit(None).cast("bigint")
        count = F.col("count")
        return df.select(*PARTIAL_KEYS, (count if expected else none).alias("expected"),
                         (none if expected else count).alias("stored"))

    keys = rows(mentions, True).unionByName(rows(stored, False)).groupBy(*PARTIAL_KEYS).agg(
        F.sum("expected").alias("expected"), F.sum("stored").alias("stored"))
    expected, held = F.col("expected"), F.col("stored")
    return keys.groupBy("received_date").agg(
        F.count_if(expected == held).alias("right_keys"), F.count_if(expected != held).alias("miscounted_keys"),
        F.count_if(held.isNull()).alias("missing_keys"), F.count_if(expected.isNull()).alias("unexpected_keys"),
        F.coalesce(F.sum(expected), F.lit(0)).alias("expected_mentions"),
        F.coalesce(F.sum(held), F.lit(0)).alias("stored_mentions"))
