"""Small hand-made event tables whose report outputs are known exactly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from belated import schemas

D = dt.date
LIP = "lipstick_sku_guid"
CONTOUR = "face_contour_item_guid_list"


def raw_events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw events from partial dicts; missing columns are null, event ids are row numbers."""
    full = []
    for i, r in enumerate(rows):
        day = r.get("f_timestamp_day")
        full.append((
            r.get("event_id", i), r.get("e_key"),
            dt.datetime(day.year, day.month, day.day, 12) if day else None, day,
            r.get("e_segment_map"), r.get("f_country"), r.get("f_os"), r.get("f_device_id"),
            r.get("f_app_version", "1.0"), r["received_date"],
        ))
    return spark.createDataFrame(full, schemas.APP_EVENTS)


def feature_fixture(spark: SparkSession) -> DataFrame:
    """Every event day is 2024-01-10; exercises tokens, the late rule, the funnel and normalising."""
    day = D(2024, 1, 10)

    def ev(rec, stage, m, country="US", os="iOS"):
        return {"received_date": rec, "e_key": stage, "e_segment_map": m, "f_country": country, "f_os": os,
                "f_timestamp_day": day, "f_device_id": "dev"}
    rows = [
        ev(D(2024, 1, 10), "YMK_Tryout", {LIP: "a^a^b^", "screen": "home"}),
        ev(D(2024, 1, 11), "YMK_Tryout", {LIP: "a"}),
        ev(D(2024, 1, 10), "YMK_Capture", {LIP: "a^b"}),
        ev(D(2024, 1, 10), "YMK_Save", {LIP: "a"}),
        ev(D(2024, 2, 9), "YMK_Save", {LIP: "a"}),
        ev(D(2024, 2, 10), "YMK_Save", {LIP: "a"}),
        ev(D(2024, 1, 9), "YMK_Tryout", {LIP: "a"}),
        ev(D(2024, 1, 10), "YMK_Capture", {LIP: "A"}),
        *[ev(D(2024, 1, 10), s, {CONTOUR: "x"}, country=None) for s in ("YMK_Tryout", "YMK_Capture", "YMK_Save")],
        *[ev(D(2024, 1, 10), s, {CONTOUR: "x"}, "JP", "Android") for s in ("YMK_Tryout", "YMK_Capture", "YMK_Save")],
        ev(D(2024, 1, 10), "Other", {LIP: "a"}),
        ev(D(2024, 1, 10), "YMK_Tryout", None),
    ]
    return raw_events(spark, rows)


def user_fixture(spark: SparkSession) -> DataFrame:
    """Devices over two weeks around a report for arrivals on 2024-01-10."""
    def ev(rec, day, device):
        return {"received_date": rec, "f_timestamp_day": day, "f_device_id": device, "e_key": "screen_view"}
    rows = [
        ev(D(2024, 1, 1), D(2024, 1, 1), "d1"),
        ev(D(2024, 1, 1), D(2024, 1, 1), "d1"),
        ev(D(2024, 1, 2), D(2024, 1, 1), "d1"),
        ev(D(2024, 1, 1), D(2024, 1, 1), "d2"),
        ev(D(2024, 1, 2), D(2024, 1, 2), "d1"),
        ev(D(2024, 1, 7), D(2024, 1, 7), "d3"),
        ev(D(2024, 1, 8), D(2024, 1, 8), "d1"),
        ev(D(2024, 1, 8), D(2024, 1, 8), None),
        ev(D(2023, 12, 10), D(2023, 12, 10), "d2"),
        ev(D(2024, 1, 11), D(2024, 1, 11), "d4"),
    ]
    return raw_events(spark, rows)
