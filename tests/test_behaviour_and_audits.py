"""Hand-made rows for sessions, products tried together, conversion rates, store audits, changes and expected actives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from belated import schemas
from belated.operators.behaviour import sessions, tried_together
from belated.operators.features import conversion_rates, report_changes
from belated.operators.quality import audit_store
from belated.operators.users import expected_active
from tests.fixtures import CONTOUR, D, LIP, raw_events

DAY = D(2024, 1, 10)
BLUSH = "blush_sku_guid"


def _partials(spark, rows):
    """Partials of DAY from (stage, id, arrival day, count) and, if other than US, a country."""
    return spark.createDataFrame([(f"YMK_{stage}", DAY, *(country or ["US"]), "iOS", LIP, value, received, count)
                                  for stage, value, received, count, *country in rows], schemas.FEATURE_PARTIALS)


def test_a_session_ends_after_more_than_half_an_hour_without_events(spark):
    start = dt.datetime(2024, 1, 10, 23, 50)

    def event(device, seconds, key="screen"):
        return device, start + dt.timedelta(seconds=seconds), key

    events = spark.createDataFrame([
        event("a", 0, "YMK_Tryout"), event("a", 1800, "YMK_Save"), event("a", 1800, None), event("a", 3601),
        event("A", 60, "ymk_tryout"), event(None, 0), ("a", None, "screen"),
    ], "f_device_id string, f_timestamp timestamp, e_key string")
    got = sorted((r.f_device_id, (r.session_start - start).seconds, (r.session_end - start).seconds, *r[3:])
                 for r in sessions(events).collect())
    assert got == [("A", 60, 60, 1, 0, 0, 0), ("a", 0, 1800, 3, 1, 0, 1), ("a", 3601, 3601, 1, 0, 0, 0)]
    assert sessions(events.limit(0)).count() == 0


def test_partners_share_a_look_under_any_key(spark):
    looks = [{LIP: "a^A^b"}, {LIP: "b", BLUSH: "a^"}, {LIP: "a^c"}, {LIP: "a", "screen": "b"}, {LIP: "^", BLUSH: None},
             {CONTOUR: "d"}, None]
    events = raw_events(spark, [{"received_date": DAY, "e_segment_map": look} for look in looks])
    assert sorted(map(tuple, tried_together(events).collect())) == [
        ("A", "B", 1, 2, 4, 2), ("A", "C", 2, 1, 4, 1), ("B", "A", 1, 2, 2, 4), ("C", "A", 1, 1, 1, 4)]
    assert [(r.product_id, r.partner_id) for r in tried_together(events, k=1).collect() if r.product_id == "A"] == [("A", "B")]


def test_rates_round_halves_up_and_are_null_without_an_earlier_stage(spark):
    partials = _partials(spark, [("Tryout", "a", DAY, 100), ("Tryout", "A", DAY, 60), ("Capture", "a", DAY, 1, None),
                                 ("Save", "a", DAY, 3), ("Save", "b", DAY, 1), ("Other", "c", DAY, 1)])
    assert sorted(tuple(r)[2:] for r in conversion_rates(partials).collect()) == [
        ("A", "sku", 160, 1, 3, 0.0063, 3.0), ("B", "sku", 0, 0, 1, None, None)]


def test_an_audit_tells_doubled_missing_and_foreign_keys_apart(spark):
    later = D(2024, 1, 11)
    mentions = _partials(spark, [("Save", "right", DAY, 1), ("Save", "right", DAY, 1), ("Save", "doubled", DAY, 1, None),
                                 ("Save", "missing", later, 1)])
    stored = _partials(spark, [("Save", "right", DAY, 2), ("Save", "doubled", DAY, 1, None), ("Save", "doubled", DAY, 1, None),
                               ("Save", "RIGHT", DAY, 5)])
    assert sorted(map(tuple, audit_store(mentions, stored).collect())) == [(DAY, 1, 1, 0, 1, 3, 9), (later, 0, 0, 1, 0, 1, 0)]


def test_changes_turn_the_old_report_into_the_new_one(spark):
    before, after = DAY, D(2024, 1, 12)
    stages = ("Tryout", "Capture", "Save")
    partials = _partials(spark, [
        *((stage, "same", before, 1) for stage in stages), *((stage, "more", before, 1) for stage in stages),
        ("Save", "more", after, 2), ("Tryout", "new", before, 1), ("Capture", "new", before, 1), ("Save", "new", after, 1)])
    got = {r.value: tuple(r)[6:] for r in report_changes(partials, F.lit(after)).where(
        "country = 'US' AND os = 'iOS' AND feature = 'lipstick'").collect()}
    assert got == {"MORE": (1, 1, 1, 1, 1, 3), "NEW": (None, None, None, 1, 1, 1), "All": (2, 2, 2, 3, 3, 5)}


def test_recent_days_are_scaled_by_how_late_settled_days_were(spark):
    today = D(2024, 3, 7)
    settled, yesterday = D(2024, 2, 6), D(2024, 3, 6)
    seen = [(settled, "a", 0), (settled, "a", 9), (settled, "b", 1), (settled, None, 30), (settled, "late", 31), (D(2024, 1, 1), "a", 2),
            (yesterday, "a", 1), (yesterday, "b", 0), (yesterday, "c", 2), (today, None, 0)]
    presence = spark.createDataFrame([(day, device, day + dt.timedelta(days=lag)) for day, device, lag in seen],
                                     schemas.DEVICE_PRESENCE)
    got = {r.date: tuple(r)[1:] for r in expected_active(presence, today).collect()}
    assert len(got) == 30 and min(got) == D(2024, 2, 7)
    assert got[today] == (1, 0.25, 4.0) and got[yesterday] == (2, 0.5, 4.0) and got[min(got)] == (0, 0.75, 0.0)
    assert {tuple(r)[1:] for r in expected_active(presence.limit(0), today).collect()} == {(0, None, None)}
