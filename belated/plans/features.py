"""The feature report: raw events -> feature store -> funnel -> normalised -> 'All' totals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from belated.constants import MAX_LAG_DAYS, PRODUCT_KEYS, STAGES, TOKEN_SEPARATOR
from belated.operators.events import affected_window, drop_late, product_mentions, project_events
from belated.operators.features import (device_funnel, funnel, normalize_products, partial_counts, report_totals,
                                        report_totals_in_place, stage_mentions_by)


def feature_partials(events: DataFrame, keys: Iterable[str] = PRODUCT_KEYS, sep: str = TOKEN_SEPARATOR,
                     max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """Raw events to feature-store rows: projection, late-data rule, product ids, counts."""
    return partial_counts(drop_late(project_events(events), max_lag), keys, sep)


def mention_rows(events: DataFrame, keys: Iterable[str] = PRODUCT_KEYS, sep: str = TOKEN_SEPARATOR,
                 max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """One row per product mention of kept events, shaped like a partial with ``count`` 1.

    Summing these gives the same funnel as summing stored partials, without
    materialising the per-arrival-day counts first.
    """
    kept = drop_late(project_events(events), max_lag)
    mentions = product_mentions(kept, keys, sep, carry=("e_key", "date", "country", "os", "received_date"),
                                key_name="feature", token_name="value")
    return mentions.withColumn("count", F.lit(1).cast("bigint"))


def report_from_partials(partials: DataFrame, require_all: bool = True, keep_null_keys: bool = False) -> DataFrame:
    """Funnel, normalising and 'All' totals over whatever partials are given."""
    return report_totals_in_place(normalize_products(funnel(partials, require_all=require_all, keep_null_keys=keep_null_keys)))


def feature_report(partials: DataFrame, start, end=None, require_all: bool = True, keep_null_keys: bool = False,
                   max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """The feature report for arrival days ``start``..``end``: every event day they can change.

    Reads the partials of event days ``start - max_lag``..``end`` that arrived
    up to ``end + max_lag``, so each reported day is whole.
    """
    window = affected_window(partials, start, end if end is not None else start, max_lag)
    return report_from_partials(window, require_all, keep_null_keys)


def feature_report_from_events(events: DataFrame, start, end=None, keys: Iterable[str] = PRODUCT_KEYS,
                               sep: str = TOKEN_SEPARATOR, max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """The feature report computed straight from raw events, with no stored feature store.

    Mentions feed the funnel's single aggregation directly (two shuffles in
    all), and the window and stage filters reach the event scan.
    """
    window = affected_window(mention_rows(events, keys, sep, max_lag), start, end if end is not None else start, max_lag)
    return report_totals(normalize_products(funnel(window)))


def funnel_by_app_version(events: DataFrame, keys: Iterable[str] = PRODUCT_KEYS, sep: str = TOKEN_SEPARATOR,
                          max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """Tryout, capture and save mentions per event day and app version, over every kept event.

    Shows whether a release changed how far users get in the funnel; a null
    version is a group of its own.
    """
    kept = drop_late(events.withColumn("date", F.col("f_timestamp_day")), max_lag)
    mentions = product_mentions(kept, keys, sep, carry=("e_key", "date", "f_app_version"))
    return stage_mentions_by(mentions, ["date", "f_app_version"])


def device_funnel_in_order(events: DataFrame, keys: Iterable[str] = PRODUCT_KEYS, sep: str = TOKEN_SEPARATOR,
                           max_lag: int = MAX_LAG_DAYS) -> DataFrame:
    """Devices per event day and product that tried, then captured, then saved it, over every kept event.

    Events without a device or a time can't be put in order and are left out.
    """
    kept = drop_late(events.withColumn("date", F.col("f_timestamp_day")), max_lag).where(
        F.col("f_device_id").isNotNull() & F.col("f_timestamp").isNotNull() & F.col("e_key").isin(list(STAGES)))
    return device_funnel(product_mentions(kept, keys, sep, carry=("date", "f_device_id", "e_key", "f_timestamp"),
                                          key_name="feature", token_name="value"))
