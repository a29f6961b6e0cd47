"""Operators on raw events: projection, the late-data rule, windows, property maps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from belated.constants import MAX_LAG_DAYS, PRODUCT_KEYS, TOKEN_SEPARATOR
from belated.functions.dates import arrival_lag, as_date, to_day, week_start
from belated.functions.products import distinct_tokens

PROJECTED_COLUMNS = ("e_key", "date", "e_segment_map", "country", "os", "f_device_id", "received_date")


def project_events(events: DataFrame) -> DataFrame:
    """The columns the reports need, renamed: event day to ``date``, country and OS shortened.

    Every row is kept and no value changes; the arrival day rides along.
    """
    return events.select(
        "e_key",
        F.col("f_timestamp_day").alias("date"),
        "e_segment_map",
        F.col("f_country").alias("country"),
        F.col("f_os").alias("os"),
        "f_device_id",
        "received_date",
    )


def kept_by_late_rule(day: str | Column = "date", received: str | Column = "received_date",
                      max_lag: int = MAX_LAG_DAYS) -> Column:
    """True for an event that arrived on its event day or at most ``max_lag`` days later.

    Null (so dropped by a filter) for undated events.
    """
    return arrival_lag(received, day).between(0, max_lag)


def drop_late(events: DataFrame, max_lag: int = MAX_LAG_DAYS, day: str = "date") -> DataFrame:
    """Late-data rule: each event is judged against its own arrival day.

    Drops undated events, events dated after their arrival and events more than
    ``max_lag`` days late.  This is not a watermark: it never depends on the
    newest event time seen.
    """
    return events.where(kept_by_late_rule(day, "received_date", max_lag))


def late_reason(day: str | Column = "f_timestamp_day", received: str | Column = "received_date",
                max_lag: int = MAX_LAG_DAYS) -> Column:
    """Why the late-data rule drops an event: 'undated', 'future' or 'too_late'; null if kept."""
    d = F.col(day) if isinstance(day, str) else day
    lag = arrival_lag(received, d)
    return (F.when(d.isNull(), F.lit("undated"))
            .when(lag < 0, F.lit("future"))
            .when(lag > max_lag, F.lit("too_late")))


def late_event_quarantine(events: DataFrame, max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """The raw events the late-data rule drops, unchanged, each with its reason."""
    return events.withColumn("reason", late_reason("f_timestamp_day", "received_date", max_lag)).where(
        F.col("reason").isNotNull())


def window_bounds(start, end, max_lag: int = MAX_LAG_DAYS) -> tuple[dt.date, dt.date, dt.date, dt.date]:
    """Event-day and arrival-day bounds a report for arrivals ``start``..``end`` must read.

    Returns (date_lo, date_hi, received_lo, received_hi): event days from
    ``start - max_lag`` to ``end`` can change, and every contribution to them
    arrived from ``start - max_lag`` to ``end + max_lag``.
    """
    s, e = to_day(start), to_day(end)
    lag = dt.timedelta(days=max_lag)
    return s - lag, e, s - lag, e + lag


def affected_window(df: DataFrame, start, end, max_lag: int = MAX_LAG_DAYS,
                    day: str = "date", received: str = "received_date") -> DataFrame:
    """Rows a report for arrivals ``start``..``end`` needs: the event days they can change, whole.

    Written as two ``between`` tests on typed literals, which Spark pushes into
    the Parquet scan and uses to prune partitions.
    """
    date_lo, date_hi, rec_lo, rec_hi = window_bounds(start, end, max_lag)
    return df.where(F.col(day).between(as_date(date_lo), as_date(date_hi))
                    & F.col(received).between(as_date(rec_lo), as_date(rec_hi)))


def product_map(map_col: str | Column = "e_segment_map", keys: Iterable[str] = PRODUCT_KEYS) -> Column:
    """The property map restricted to the product keys (exact case); null stays null."""
    m = F.col(map_col) if isinstance(map_col, str) else map_col
    keys = list(dict.fromkeys(keys))
    return F.map_filter(m, lambda k, v: k.isin(keys))


def keep_keys(events: DataFrame, keys: Iterable[str] = PRODUCT_KEYS, map_col: str = "e_segment_map",
              out: str = "product_map", carry: Iterable[str] = ("event_id", "received_date")) -> DataFrame:
    """Each event's property map restricted to the product keys, values unchanged (nulls too)."""
    return events.select(*carry, product_map(map_col, keys).alias(out))


def explode_properties(events: DataFrame, map_col: str = "e_segment_map",
                       carry: Iterable[str] = ("event_id", "received_date")) -> DataFrame:
    """One row per property of each event; a null or empty map gives no row."""
    return events.select(*carry, F.explode(map_col).alias("key", "value"))


def product_mentions(events: DataFrame, keys: Iterable[str] = PRODUCT_KEYS, sep: str = TOKEN_SEPARATOR,
                     map_col: str = "e_segment_map", carry: Iterable[str] = (),
                     key_name: str = "key", token_name: str = "token") -> DataFrame:
    """One row per distinct product id per event and product key.

    The map is filtered to product keys with a non-null value before it is
    exploded, so unrelated properties never become rows.
    """
    keys = list(dict.fromkeys(keys))
    filtered = F.map_filter(F.col(map_col), lambda k, v: k.isin(keys) & v.isNotNull())
    per_key = events.select(*carry, F.explode(filtered).alias(key_name, "_raw"))
    return per_key.select(*carry, key_name, F.explode(distinct_tokens("_raw", sep)).alias(token_name))


def explode_distinct_tokens(events: DataFrame, keys: Iterable[str] = PRODUCT_KEYS, sep: str = TOKEN_SEPARATOR,
                            map_col: str = "e_segment_map",
                            carry: Iterable[str] = ("event_id", "received_date")) -> DataFrame:
    """Product ids of each product property: the value split on ``sep``, each distinct id once."""
    return product_mentions(events, keys, sep, map_col, carry)


def select_stage(partials: DataFrame, stage: str, alias: str) -> DataFrame:
    """One funnel stage from the feature store, its count named after the stage."""
    return partials.where(F.col("e_key") == F.lit(stage)).select(
        "date", "country", "os", "feature", "value", "received_date", F.col("count").alias(alias))


def with_arrival_lag(events: DataFrame, out: str = "lag_days") -> DataFrame:
    """Raw events with their arrival lag in whole days."""
    return events.select("event_id", "received_date", "f_timestamp_day",
                         arrival_lag("received_date", "f_timestamp_day").alias(out))


def event_week_starts(events: DataFrame) -> DataFrame:
    """Each distinct event day and the Monday that starts its week."""
    days = events.where(F.col("f_timestamp_day").isNotNull()).select(F.col("f_timestamp_day").alias("day")).distinct()
    return days.select("day", week_start("day").alias("week_start"))


def first_arrivals(events: DataFrame, key: str = "event_id", received: str = "received_date") -> DataFrame:
    """Each event once: the whole row of its earliest arrival, its nulls and its property map included.

    Rows equal in both columns are copies, of which any one stays.  Undated, late and
    future-dated events stay too, and so the result is its own result.
    """
    row = F.struct(*events.columns)
    return events.groupBy(key).agg(F.min_by(row, received).alias("row")).select("row.*")
