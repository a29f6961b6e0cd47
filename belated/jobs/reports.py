"""Read-only jobs: each reads the warehouse tables and returns one report or operator result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from belated.constants import CAPTURE, DAILY, TRYOUT, WEEKLY
from belated.functions.dates import as_date, to_day
from belated.functions.products import feature_name as feature_name_of
from belated.functions.products import product_id as product_id_of
from belated.functions.products import sku_or_item as sku_or_item_of
from belated.operators import behaviour as be
from belated.operators import catalog as cat
from belated.operators import events as ev
from belated.operators import features as fe
from belated.operators import quality as qa
from belated.operators import users as us
from belated.plans import features as feature_plan
from belated.plans import users as user_plan
from belated.sources.arrivals import scan_arrivals as scan_arrival_days
from belated.sources.tables import read_table, scan_partitioned as scan_store, table_path

# The arrival days the jobs restate by default: one week of uploads.
REPORT_START = "2024-03-01"
REPORT_END = "2024-03-07"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_events")


def _partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_partials")


def _presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_presence")


# --- feature store and feature report -------------------------------------------------------------

def partial_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product mention counts per event name, day, country, OS, key, id and arrival day, all arrivals."""
    return feature_plan.feature_partials(_events(spark, tables_dir))


def merge_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored partial counts merged across arrival days."""
    return fe.merge_partials(_partials(spark, tables_dir))


def funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tryout, capture and save counts per cell of the whole store, cells with all three stages."""
    return fe.funnel(_partials(spark, tables_dir))


def normalize_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel rows with feature names, sku-or-item kinds and upper-case ids."""
    return fe.normalize_products(fe.funnel(_partials(spark, tables_dir)))


def feature_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored product key and the feature it names."""
    keys = _partials(spark, tables_dir).select("feature").distinct()
    return keys.select("feature", feature_name_of("feature").alias("feature_name"))


def product_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored product id and its normalised (upper-case) form."""
    ids = _partials(spark, tables_dir).select("value").distinct()
    return ids.select("value", product_id_of("value").alias("product_id"))


def sku_or_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored product key classified as a sku key or an item key."""
    keys = _partials(spark, tables_dir).select("feature").distinct()
    return keys.select("feature", sku_or_item_of("feature").alias("sku_or_item"))


def cube_with_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised funnel counts of the whole store summed over all 16 roll-ups, with grouping id."""
    return fe.cube_with_all(fe.normalize_products(fe.funnel(_partials(spark, tables_dir))))


def consolidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cube merged on the six report keys: the feature report over the whole store."""
    return fe.consolidate(fe.cube_with_all(fe.normalize_products(fe.funnel(_partials(spark, tables_dir)))))


def feature_report(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """The feature report restated for arrivals ``start``..``end``, from the feature store."""
    return feature_plan.feature_report(_partials(spark, tables_dir), start, end)


def feature_report_from_events(spark: SparkSession, tables_dir: str, start=REPORT_START,
                               end=REPORT_END) -> DataFrame:
    """The feature report for arrivals ``start``..``end`` straight from raw events."""
    return feature_plan.feature_report_from_events(_events(spark, tables_dir), start, end)


def funnel_zero_fill(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """The feature report keeping products that miss a stage, the missing stage counted 0."""
    return feature_plan.feature_report(_partials(spark, tables_dir), start, end, require_all=False)


def funnel_keep_null_keys(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """The feature report keeping events of unknown country or OS as cells of their own."""
    return feature_plan.feature_report(_partials(spark, tables_dir), start, end, keep_null_keys=True)


# --- user store and user report -------------------------------------------------------------------

def user_report(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Daily and weekly active and new devices for arrivals ``start``..``end``, from the user store."""
    return user_plan.user_report(_presence(spark, tables_dir), start, end)


def user_report_from_events(spark: SparkSession, tables_dir: str, start=REPORT_START,
                            end=REPORT_END) -> DataFrame:
    """The user report for arrivals ``start``..``end`` straight from raw events."""
    return user_plan.user_report_from_events(_events(spark, tables_dir), start, end)


def user_report_distinct_devices(spark: SparkSession, tables_dir: str, start=REPORT_START,
                                 end=REPORT_END) -> DataFrame:
    """The user report with daily active counting each device once per day."""
    return user_plan.user_report(_presence(spark, tables_dir), start, end, distinct_devices=True)


def user_report_keep_empty(spark: SparkSession, tables_dir: str, start=REPORT_START,
                           end=REPORT_END) -> DataFrame:
    """The user report keeping days and weeks without a new device."""
    return user_plan.user_report(_presence(spark, tables_dir), start, end, keep_empty=True)


def user_report_full_history(spark: SparkSession, tables_dir: str, start=REPORT_START,
                             end=REPORT_END) -> DataFrame:
    """The user report in which new means first seen anywhere in the store."""
    return user_plan.user_report(_presence(spark, tables_dir), start, end, full_history=True)


def user_report_whole_weeks(spark: SparkSession, tables_dir: str, start=REPORT_START,
                            end=REPORT_END) -> DataFrame:
    """The user report whose weekly rows cover whole Monday-to-Sunday weeks."""
    return user_plan.user_report(_presence(spark, tables_dir), start, end, whole_weeks=True)


def user_report_all_options(spark: SparkSession, tables_dir: str, start=REPORT_START,
                            end=REPORT_END) -> DataFrame:
    """The user report with every correction on: distinct daily devices, empty periods, new ever, whole weeks."""
    return user_plan.user_report(_presence(spark, tables_dir), start, end, distinct_devices=True,
                                 keep_empty=True, full_history=True, whole_weeks=True)


def distinct_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user store without repeated rows."""
    return us.distinct_presence(_presence(spark, tables_dir))


def daily_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active devices per event day, once per device and arrival day, over the whole store."""
    return us.daily_active(_presence(spark, tables_dir))


def weekly_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active devices per Monday-based week over the whole store."""
    return us.weekly_active(_presence(spark, tables_dir))


def first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's first event day and first week in the store."""
    return us.first_seen(_presence(spark, tables_dir))


def new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New devices per day and per week over the whole store."""
    return us.new_users(us.first_seen(_presence(spark, tables_dir)))


def join_active_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active and new device counts per day and per week over the whole store, which is read once."""
    return us.period_counts(_presence(spark, tables_dir), F.lit(True), (DAILY, WEEKLY))


def rolling_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices active within the last 1, 7 and 30 days of every calendar day of the user store."""
    return us.rolling_active(_presence(spark, tables_dir))


def user_report_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active and new devices per day and week, by country and OS with totals, from all raw events."""
    return user_plan.user_report_by_market(_events(spark, tables_dir))


def retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New devices per first day and how many came back within 7 and 30 days, over the whole store."""
    return us.retention(_presence(spark, tables_dir))


def stack_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and weekly active device counts in one table tagged by grain."""
    presence = _presence(spark, tables_dir)
    return us.stack_grains(us.daily_active(presence), us.weekly_active(presence))


def order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published user report sorted by date, daily before weekly."""
    return us.order_report(read_table(spark, tables_dir, "active_users"))


# --- raw-event operators --------------------------------------------------------------------------

def project_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events with the report's column names, every row kept."""
    return ev.project_events(_events(spark, tables_dir))


def drop_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events that pass the late-data rule, projected."""
    return ev.drop_late(ev.project_events(_events(spark, tables_dir)))


def affected_window(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """The stored partials a report for arrivals ``start``..``end`` reads."""
    return ev.affected_window(_partials(spark, tables_dir), start, end)


def keep_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's properties restricted to product keys."""
    return ev.keep_keys(_events(spark, tables_dir))


def select_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capture stage of the feature store, its count named capture_count."""
    return ev.select_stage(_partials(spark, tables_dir), CAPTURE, "capture_count")


def explode_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event property."""
    return ev.explode_properties(_events(spark, tables_dir))


def explode_distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct product id per event and product key."""
    return ev.explode_distinct_tokens(_events(spark, tables_dir))


def arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw event's arrival lag in whole days."""
    return ev.with_arrival_lag(_events(spark, tables_dir))


def week_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event day and the Monday that starts its week."""
    return ev.event_week_starts(_events(spark, tables_dir))


def scan_arrivals(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Raw events of arrival days ``start``..``end`` with their declared schema."""
    return scan_arrival_days(spark, table_path(tables_dir, "app_events"), start, end)


def scan_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature store read back with its declared schema."""
    return scan_store(spark, table_path(tables_dir, "feature_partials"))


# --- lateness and quality -------------------------------------------------------------------------

def arrival_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events per arrival day and lag."""
    return qa.arrival_lag_profile(_events(spark, tables_dir))


def arrival_day_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation counts per arrival day."""
    return qa.arrival_day_quality(_events(spark, tables_dir))


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile arrival lag per event day."""
    return qa.arrival_lag_quantiles(_events(spark, tables_dir))


def approx_daily_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active devices per event day (about 1% error)."""
    return qa.approx_active(_events(spark, tables_dir), "daily")


def approx_weekly_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active devices per Monday week (about 1% error)."""
    return qa.approx_active(_events(spark, tables_dir), "weekly")


# --- product catalog ------------------------------------------------------------------------------

def brand_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tryout, capture and save counts of completed funnels per event day and brand, over the whole feature store."""
    return cat.brand_funnel(fe.funnel(_partials(spark, tables_dir)), read_table(spark, tables_dir, "product_catalog"))


def unknown_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids in the feature store that the product catalog does not list."""
    return cat.unknown_products(_partials(spark, tables_dir), read_table(spark, tables_dir, "product_catalog"))


def retired_product_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions in the feature store of products after their catalog retirement date."""
    return cat.retired_product_mentions(_partials(spark, tables_dir), read_table(spark, tables_dir, "product_catalog"))


def top_tried_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products most tried on per event day, over the whole feature store."""
    return cat.top_tried_products(_partials(spark, tables_dir))


def funnel_by_app_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tryout, capture and save mentions per event day and app version, from raw events."""
    return feature_plan.funnel_by_app_version(_events(spark, tables_dir))


def device_funnel_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices per event day and product that tried it, then captured and then saved it, from raw events."""
    return feature_plan.device_funnel_in_order(_events(spark, tables_dir))


def funnel_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures per tryout and saves per capture of every product and event day, over the whole feature store."""
    return fe.conversion_rates(_partials(spark, tables_dir))


# --- use of the app -------------------------------------------------------------------------------

def _kept_once(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """``columns`` of each raw event's first arrival, if that passes the late-data rule."""
    events = _events(spark, tables_dir).select("event_id", "received_date", "f_timestamp_day", "e_key", *columns)
    return ev.drop_late(ev.first_arrivals(events), day="f_timestamp_day")


def app_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of use per device, which end after 30 minutes without an event, and their funnel events."""
    return be.sessions(_kept_once(spark, tables_dir, "f_device_id", "f_timestamp"))


def products_tried_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products most often tried on in one look with each product."""
    tryouts = _kept_once(spark, tables_dir, "e_segment_map").where(F.col("e_key") == TRYOUT)
    return be.tried_together(tryouts)


# --- state of the stores and reports --------------------------------------------------------------

def audit_feature_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Right, miscounted, missing and unexpected keys of the feature store per arrival day, against the raw events."""
    return qa.audit_store(feature_plan.mention_rows(_events(spark, tables_dir)), _partials(spark, tables_dir))


def feature_report_changes(spark: SparkSession, tables_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Feature report cells that the arrivals ``start``..``end`` added or changed, with old and new counts."""
    so_far = ev.affected_window(_partials(spark, tables_dir), start, end).where(F.col("received_date") <= as_date(end))
    return fe.report_changes(so_far, as_date(start))


def nowcast_active_devices(spark: SparkSession, tables_dir: str, as_of=REPORT_END) -> DataFrame:
    """Active devices of the last 30 days as known on ``as_of``, and how many to expect in the end."""
    return us.expected_active(_presence(spark, tables_dir), to_day(as_of))
