"""Declared schemas of every table, so reads never infer and empty tables still load."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DateType()
_L = T.LongType()

APP_EVENTS = T.StructType([
    T.StructField("event_id", _L),
    T.StructField("e_key", _S),
    T.StructField("f_timestamp", T.TimestampType()),
    T.StructField("f_timestamp_day", _D),
    T.StructField("e_segment_map", T.MapType(_S, _S, valueContainsNull=True)),
    T.StructField("f_country", _S),
    T.StructField("f_os", _S),
    T.StructField("f_device_id", _S),
    T.StructField("f_app_version", _S),
    T.StructField("received_date", _D),
])

# Raw events without the arrival day, as they sit inside one arrival-day folder.
LANDED_EVENTS = T.StructType([f for f in APP_EVENTS.fields if f.name != "received_date"])

FEATURE_PARTIALS = T.StructType([
    T.StructField("e_key", _S),
    T.StructField("date", _D),
    T.StructField("country", _S),
    T.StructField("os", _S),
    T.StructField("feature", _S),
    T.StructField("value", _S),
    T.StructField("received_date", _D),
    T.StructField("count", _L),
])

DEVICE_PRESENCE = T.StructType([
    T.StructField("date", _D),
    T.StructField("f_device_id", _S),
    T.StructField("received_date", _D),
])

EVENT_COUNT = T.StructType([
    T.StructField("date", _D),
    T.StructField("country", _S),
    T.StructField("os", _S),
    T.StructField("feature", _S),
    T.StructField("value", _S),
    T.StructField("sku_or_item", _S),
    T.StructField("tryout_count", _L),
    T.StructField("capture_count", _L),
    T.StructField("save_count", _L),
    T.StructField("latest", T.BooleanType()),
])

ACTIVE_USERS = T.StructType([
    T.StructField("date", _D),
    T.StructField("duration", _S),
    T.StructField("active_users_count", _L),
    T.StructField("new_users_count", _L),
    T.StructField("latest", T.BooleanType()),
])

# The two reports as computed, before publishing adds the ``latest`` flag.
FEATURE_REPORT = T.StructType([f for f in EVENT_COUNT.fields if f.name != "latest"])
USER_REPORT = T.StructType([f for f in ACTIVE_USERS.fields if f.name != "latest"])

PRODUCT_CATALOG = T.StructType([
    T.StructField("product_guid", _S),
    T.StructField("segment_key", _S),
    T.StructField("brand_name", _S),
    T.StructField("shade_name", _S),
    T.StructField("launched_on", _D),
    T.StructField("retired_on", _D),
])

TABLES: dict[str, T.StructType] = {
    "app_events": APP_EVENTS,
    "feature_partials": FEATURE_PARTIALS,
    "device_presence": DEVICE_PRESENCE,
    "event_count": EVENT_COUNT,
    "active_users": ACTIVE_USERS,
    "product_catalog": PRODUCT_CATALOG,
}
