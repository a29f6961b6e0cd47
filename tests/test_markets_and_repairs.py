"""Hand-made rows for the market report, rolling actives, the ordered funnel, deduplication and report repair."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import re
import tempfile

import pytest

from belated import schemas
from belated.operators.events import first_arrivals
from belated.operators.features import device_funnel
from belated.operators.users import active_by_market, rolling_active
from belated.plans import refresh as rf
from belated.plans.features import device_funnel_in_order
from belated.sources.versions import current_path, read_current, write_version
from tests.fixtures import D, LIP, raw_events
from tests.helpers import assert_same_rows, spark_rows

DAY = D(2024, 1, 10)  # a Wednesday


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="belated-repairs-")


def _presence(spark, rows):
    return spark.createDataFrame([(day, device, day) for day, device in rows], schemas.DEVICE_PRESENCE)


def test_a_device_in_two_countries_counts_once_in_totals(spark):
    seen = spark.createDataFrame([
        (DAY, "a", "US", "iOS"), (DAY, "a", "JP", "iOS"), (DAY, "a", "JP", "iOS"), (D(2024, 1, 11), "a", "FR", "iOS"),
        (D(2024, 1, 11), "b", None, "All"), (D(2024, 1, 15), "b", None, None), (DAY, None, "US", "iOS"),
    ], "date date, f_device_id string, country string, os string")
    got = {(r.date.day, r.duration[0], r.country, r.os): (r.active_users_count, r.new_users_count)
           for r in active_by_market(seen).collect()}
    assert got[10, "d", "US", "iOS"] == (2, 2) and got[10, "d", "JP", "iOS"] == (1, 1)
    assert got[10, "d", "All", "All"] == got[10, "d", "All", "iOS"] == (2, 2)
    assert got[11, "d", "FR", "iOS"] == (1, 0)  # new the day before, in another country
    assert got[11, "d", None, "All"] == (1, 1)  # an OS named like the total is not listed twice
    assert got[8, "w", "FR", "iOS"] == (1, 1) and got[8, "w", "All", "All"] == (3, 3)
    assert got[15, "w", None, None] == (1, 0)
    assert {key[2:] for key in got if key[:2] == (11, "d")} == {
        ("FR", "iOS"), ("FR", "All"), ("All", "iOS"), ("All", "All"), (None, "All")}


def test_market_cells_equal_sets_of_devices_and_are_never_held_per_device(spark):
    pick = random.Random(5)
    rows = [(D(2024, 1, pick.randint(5, 18)), pick.choice(["a", "b", "c", None]), pick.choice(["US", "All", None]),
             pick.choice(["iOS", "All", None]), pick.choice(["1", "2", None])) for _ in range(60)]
    dims = ("country", "os", "version")
    report = active_by_market(spark.createDataFrame(
        rows, "date date, f_device_id string, country string, os string, version string"), dims)
    first = {device: min(row[0] for row in rows if row[1] == device) for device in {row[1] for row in rows}}
    cells = {}
    for day, device, *market in rows:
        for duration, start in (("daily", lambda d: d), ("weekly", lambda d: d - dt.timedelta(days=d.weekday()))):
            for cell in itertools.product(*((value, "All") for value in market)):
                active, new = cells.setdefault((start(day), duration, *cell), (set(), set()))
                active.add(device)
                if start(day) == start(first[device]):
                    new.add(device)
    assert_same_rows(spark_rows(report), [(*cell, len(active), len(new)) for cell, (active, new) in cells.items()])
    # A hash table of cells per device would take many times the memory of the rows.
    grouped = re.findall(r"Aggregate\(keys=\[(.*?)\]", report._jdf.queryExecution().executedPlan().toString())
    assert grouped and not any("f_device_id" in keys and "duration" in keys for keys in grouped)


def test_rolling_actives_merge_a_devices_days(spark):
    rows = [(DAY, "a"), (DAY, "a"), (D(2024, 1, 12), "a"), (D(2024, 1, 17), None), (D(2024, 2, 20), "a"), (D(2024, 2, 20), "A")]
    got = {r.date: tuple(r)[1:] for r in rolling_active(_presence(spark, rows)).collect()}
    assert len(got) == 42 and max(got) == D(2024, 2, 20)
    for day, counts in got.items():
        for span, count in zip((1, 7, 30), counts):
            since = day - dt.timedelta(days=span)
            assert count == len({device for seen, device in rows if since < seen <= day}), (day, span)
    assert rolling_active(_presence(spark, [])).count() == 0


def test_funnel_steps_count_only_in_order(spark):
    def mention(device, stage, minute, value="x"):
        return DAY, device, f"YMK_{stage}", dt.datetime(2024, 1, 10, 8, minute), LIP, value

    mentions = spark.createDataFrame([
        mention("early capture", "Capture", 1), mention("early capture", "Tryout", 2), mention("early capture", "Save", 3),
        mention("all", "Tryout", 5), mention("all", "Capture", 5, "X"), mention("all", "Save", 5),
        mention("save first", "Tryout", 1), mention("save first", "Save", 2), mention("save first", "Capture", 3),
        mention("between", "Capture", 1), mention("between", "Tryout", 2), mention("between", "Save", 4),
        mention("between", "Capture", 3), mention("between", "Capture", 9),
        mention("no tryout", "Capture", 1), mention("no tryout", "Save", 2), mention("other", "Tryout", 1, "y"),
    ], "date date, f_device_id string, e_key string, f_timestamp timestamp, feature string, value string")
    assert sorted(map(tuple, device_funnel(mentions).collect())) == [
        (DAY, "lipstick", "X", "sku", 4, 3, 2), (DAY, "lipstick", "Y", "sku", 1, 0, 0)]


def test_the_ordered_funnel_needs_a_device_and_a_timely_arrival(spark):
    row = {"f_timestamp_day": DAY, "e_key": "YMK_Tryout", "e_segment_map": {LIP: "a^A^"}}
    events = raw_events(spark, [row | {"received_date": DAY, "f_device_id": "d"}, row | {"received_date": DAY},
                                row | {"received_date": D(2024, 3, 1), "f_device_id": "late"}])
    assert [tuple(r) for r in device_funnel_in_order(events).collect()] == [(DAY, "lipstick", "A", "sku", 1, 0, 0)]


def test_the_first_arrival_of_an_event_wins_as_a_whole(spark):
    events = raw_events(spark, [
        {"event_id": 1, "received_date": D(2024, 1, 12), "f_country": "US", "e_segment_map": {"a": "1"}},
        {"event_id": 1, "received_date": DAY, "e_segment_map": None},
        {"event_id": 1, "received_date": DAY, "e_segment_map": None},
        {"event_id": 2, "received_date": D(2024, 3, 1), "f_timestamp_day": DAY, "e_segment_map": {"b": None}}])
    once = first_arrivals(events)
    assert once.columns == events.columns
    rows = {r.event_id: r for r in once.collect()}
    assert len(rows) == once.count() == 2
    assert (rows[1].received_date, rows[1].f_country, rows[1].e_segment_map) == (DAY, None, None)
    assert rows[2].e_segment_map == {"b": None}
    assert_same_rows(spark_rows(first_arrivals(once)), spark_rows(once))


def test_repair_restates_only_broken_periods_and_only_once(spark, scratch):
    store, published = f"{scratch}/store", f"{scratch}/published"
    _presence(spark, [(DAY, "a"), (D(2024, 1, 11), "b"), (D(2024, 1, 12), "c"), (D(2024, 1, 13), "d")]).write.parquet(store)
    spark.createDataFrame([
        (DAY, "daily", 70, 7, True),  # sound, whatever it says
        (D(2024, 1, 11), "daily", 9, 9, False), (D(2024, 1, 12), "daily", 1, 1, True), (D(2024, 1, 12), "daily", 2, 1, True),
        (D(2024, 1, 20), "daily", 5, 5, False), (D(2024, 1, 8), "weekly", 50, 5, True),
    ], schemas.ACTIVE_USERS).write.parquet(published)
    expected = [(DAY, "daily", 70, 7, True), *((D(2024, 1, day), "daily", 1, 1, True) for day in (11, 12, 13)),
                (D(2024, 1, 8), "weekly", 50, 5, True)]
    for _ in range(2):
        assert_same_rows(spark_rows(rf.repair_users(spark, store, published)), expected)


@pytest.mark.parametrize("by", [[], ["received_date"]])
def test_a_stopped_first_version_leaves_the_plain_table(spark, scratch, by):
    path = f"{scratch}/table"
    old, new = _presence(spark, [(DAY, "old")]), _presence(spark, [(DAY, "new"), (DAY, "newer")])
    (old.write.partitionBy(*by) if by else old.write).parquet(path)
    # What a write leaves that is stopped while it runs: files, but no mark.
    new.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/version=000000000001")
    assert not os.path.exists(f"{path}/version=000000000001/_SUCCESS")
    assert current_path(spark, path) == path
    assert_same_rows(spark_rows(read_current(spark, path, schemas.DEVICE_PRESENCE)), spark_rows(old))
    write_version(new, path, by)
    assert_same_rows(spark_rows(read_current(spark, path, schemas.DEVICE_PRESENCE)), spark_rows(new))


def test_reports_survive_a_stop_and_sessions_without_success_marks(spark, scratch):
    events = raw_events(spark, [{"received_date": DAY, "f_timestamp_day": DAY, "f_device_id": "a", "e_key": stage,
                                 "f_country": "US", "f_os": "iOS", "e_segment_map": {LIP: "p"}}
                                for stage in ("YMK_Tryout", "YMK_Capture", "YMK_Save")])
    events.write.parquet(f"{scratch}/events")
    old = (D(2023, 1, 2), "daily", 4, 4, True)
    setting = "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs"
    hadoop = spark._jsc.hadoopConfiguration()
    hadoop.set(setting.removeprefix("spark.hadoop."), "false")
    try:
        for name, job, days in (("refresh", rf.refresh_users, (DAY,)), ("backfill", rf.backfill_users, (DAY,))):
            published = f"{scratch}/{name}"
            spark.createDataFrame([old], schemas.ACTIVE_USERS).write.parquet(published)
            os.makedirs(f"{published}/version=000000000001")
            rows = spark_rows(job(spark, f"{scratch}/events", f"{scratch}/{name}-store", published, *days))
            assert old in rows and (DAY, "daily", 1, 1, True) in rows
        assert not os.path.exists(f"{published}/version=000000000002/_SUCCESS")
        assert rf.rebuild_users(spark, f"{scratch}/events", f"{scratch}/s", f"{scratch}/p").count() == 2
        assert rf.rebuild_features(spark, f"{scratch}/events", f"{scratch}/fs", f"{scratch}/fp").count() == 16
    finally:
        hadoop.unset(setting.removeprefix("spark.hadoop."))
