"""Storage semantics: arrival-day scans, idempotent replacement, stale partitions, refresh rules."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from belated import schemas
from belated.plans import refresh as rf
from belated.sources.arrivals import check_range, scan_arrival_folders, scan_arrivals
from belated.sources.store import append_partitioned, replace_partitions
from belated.sources.tables import read_parquet
from belated.sources.versions import current_path, read_current
from tests.fixtures import D, feature_fixture, raw_events
from tests.helpers import assert_same_rows, spark_rows


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="belated-storage-")


def _landing(spark, root, days_rows):
    # One plain folder per arrival day, some with key=value subfolders below.
    for day, rows, nested in days_rows:
        df = raw_events(spark, rows).drop("received_date")
        path = f"{root}/{day.isoformat()}" + ("/a_complex_time=1_0330" if nested else "")
        df.write.mode("append").parquet(path)


def test_check_range():
    assert check_range("2024-03-01") == (D(2024, 3, 1), D(2024, 3, 1))
    with pytest.raises(ValueError):
        check_range("2024-03-02", "2024-03-01")


def test_scan_arrival_folders(spark, scratch):
    root = f"{scratch}/landing"
    row = {"received_date": None, "f_timestamp_day": D(2024, 3, 1), "e_key": "x"}
    _landing(spark, root, [(D(2024, 3, 1), [row, row], False), (D(2024, 3, 3), [row], True),
                           (D(2024, 3, 9), [row], False)])
    got = sorted(r.received_date for r in scan_arrival_folders(spark, root, "2024-03-01", "2024-03-05").collect())
    assert got == [D(2024, 3, 1), D(2024, 3, 1), D(2024, 3, 3)]
    every = scan_arrival_folders(spark, root)
    assert every.count() == 4
    assert scan_arrival_folders(spark, root, "2025-01-01", "2025-01-02").count() == 0
    assert every.columns == schemas.APP_EVENTS.fieldNames()
    _landing(spark, root, [(D(2024, 3, 1), [row], False)])
    raw_events(spark, [row]).drop("received_date").write.parquet(f"{root}/2024-13-45")
    days = sorted((r.received_date is None, r.received_date or D.min) for r in scan_arrival_folders(spark, root).collect())
    assert len(days) == 6 and days[-1][0]


def test_scan_arrivals_prunes_to_range(spark, sf01):
    df = scan_arrivals(spark, f"{sf01}/app_events.parquet", "2024-03-01", "2024-03-07")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    pushed = [line for line in out.getvalue().splitlines() if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(received_date,2024-03-01)" in pushed
    assert "LessThanOrEqual(received_date,2024-03-07)" in pushed
    days = {r.received_date for r in df.select("received_date").distinct().collect()}
    assert days <= {D(2024, 3, 1) + dt.timedelta(days=i) for i in range(7)}


def test_replace_partitions_is_idempotent_and_drops_stale(spark, scratch):
    path = f"{scratch}/store"
    schema = schemas.DEVICE_PRESENCE
    old = spark.createDataFrame([(D(2024, 3, 1), "a", D(2024, 3, 1)), (D(2024, 3, 2), "b", D(2024, 3, 2)),
                                 (D(2024, 3, 5), "c", D(2024, 3, 5))], schema)
    append_partitioned(old, path)
    fresh = spark.createDataFrame([(D(2024, 3, 2), "z", D(2024, 3, 2))], schema)
    in_range = F.col("received_date").between(F.lit(D(2024, 3, 2)), F.lit(D(2024, 3, 4)))
    for _ in range(2):
        replace_partitions(spark, fresh, path, schema, ["received_date"], in_range)
        rows = spark_rows(read_parquet(spark, path, schema))
        assert_same_rows(rows, [(D(2024, 3, 1), "a", D(2024, 3, 1)), (D(2024, 3, 2), "z", D(2024, 3, 2)),
                                (D(2024, 3, 5), "c", D(2024, 3, 5))])
    empty = spark.createDataFrame([], schema)
    replace_partitions(spark, empty, path, schema, ["received_date"], in_range)
    assert {r.f_device_id for r in read_parquet(spark, path, schema).collect()} == {"a", "c"}


def test_feature_refresh_twice_changes_nothing(spark, scratch):
    events_path = f"{scratch}/events"
    feature_fixture(spark).write.parquet(events_path)
    store, published = f"{scratch}/store", f"{scratch}/published"
    first = spark_rows(rf.refresh_features(spark, events_path, store, published, "2024-01-09", "2024-02-10"))
    store_rows = spark_rows(read_parquet(spark, store, schemas.FEATURE_PARTIALS))
    second = spark_rows(rf.refresh_features(spark, events_path, store, published, "2024-01-09", "2024-02-10"))
    assert_same_rows(first, second)
    assert_same_rows(store_rows, spark_rows(read_parquet(spark, store, schemas.FEATURE_PARTIALS)))
    assert len(first) == 32


def test_day_by_day_refresh_equals_one_range(spark, scratch):
    events_path = f"{scratch}/events"
    feature_fixture(spark).write.parquet(events_path)
    days = ["2024-01-09", "2024-01-10", "2024-01-11", "2024-02-09", "2024-02-10"]
    rf.run_daily(spark, lambda d: rf.ingest_features(spark, events_path, f"{scratch}/s1", d, d), days,
                 f"{scratch}/progress")
    rf.ingest_features(spark, events_path, f"{scratch}/s2", days[0], days[-1])
    a = spark_rows(read_parquet(spark, f"{scratch}/s1", schemas.FEATURE_PARTIALS))
    b = spark_rows(read_parquet(spark, f"{scratch}/s2", schemas.FEATURE_PARTIALS))
    assert_same_rows(a, b)


def test_run_daily_resumes(spark, scratch):
    seen = []
    progress = f"{scratch}/progress"
    def failing(day):
        if day == D(2024, 3, 3) and not seen.count("failed"):
            seen.append("failed")
            raise RuntimeError("stop")
        seen.append(day)
    days = [D(2024, 3, 1), D(2024, 3, 2), D(2024, 3, 3), D(2024, 3, 4)]
    with pytest.raises(RuntimeError):
        rf.run_daily(spark, failing, days, progress)
    rf.run_daily(spark, failing, days, progress)
    assert seen == [D(2024, 3, 1), D(2024, 3, 2), "failed", D(2024, 3, 3), D(2024, 3, 4)]


def test_refresh_rejects_start_after_end(spark, scratch):
    with pytest.raises(ValueError):
        rf.refresh_features(spark, f"{scratch}/none", f"{scratch}/s", f"{scratch}/p", "2024-03-02", "2024-03-01")
    assert not os.path.exists(f"{scratch}/s")


def test_user_rows_in_range_starts_weekly_on_monday():
    cond = rf.user_rows_in_range(D(2024, 1, 31), D(2024, 3, 7))
    text = str(cond)
    assert "2024-01-29" in text and "2024-01-31" in text


def test_day_by_day_refresh_equals_rebuild(spark, scratch):
    # Arrivals on three consecutive days, every event day covered by a later arrival.
    def ev(rec, day, stage, ids):
        return {"received_date": rec, "f_timestamp_day": day, "e_key": stage, "f_country": "US", "f_os": "iOS",
                "e_segment_map": {"lipstick_sku_guid": ids}}
    rows = []
    for rec in (D(2024, 3, 1), D(2024, 3, 2), D(2024, 3, 3)):
        for day in (D(2024, 2, 28), D(2024, 3, 1), rec):
            for stage in ("YMK_Tryout", "YMK_Capture", "YMK_Save"):
                rows.append(ev(rec, day, stage, "p^q" if rec.day % 2 else "p"))
    events_path = f"{scratch}/events"
    raw_events(spark, rows).write.parquet(events_path)
    store, published = f"{scratch}/store", f"{scratch}/published"
    days = [D(2024, 3, 1), D(2024, 3, 2), D(2024, 3, 3)]
    rf.run_daily(spark, lambda d: rf.refresh_features(spark, events_path, store, published, d, d), days,
                 f"{scratch}/progress")
    daily = read_current(spark, published, schemas.EVENT_COUNT).drop("latest")
    rebuilt = rf.rebuild_features(spark, events_path, f"{scratch}/s2", f"{scratch}/p2")
    assert_same_rows(spark_rows(daily), spark_rows(rebuilt))


def test_corrected_day_by_day_user_refresh_equals_rebuild(spark, scratch):
    from tests.fixtures import user_fixture
    from belated.plans import users as up
    events = user_fixture(spark)
    events_path = f"{scratch}/events"
    events.write.parquet(events_path)
    days = sorted({r.received_date for r in events.select("received_date").distinct().collect()})
    store, published = f"{scratch}/store", f"{scratch}/published"
    options = dict(distinct_devices=True, keep_empty=True, full_history=True, whole_weeks=True)
    rf.run_daily(spark, lambda d: rf.refresh_users(spark, events_path, store, published, d, d, **options),
                 days, f"{scratch}/progress")
    daily = read_current(spark, published, schemas.ACTIVE_USERS).drop("latest")
    rebuilt = up.user_report_all(up.presence_rows(events), distinct_devices=True, keep_empty=True)
    assert_same_rows(spark_rows(daily), spark_rows(rebuilt))


def test_failed_publish_keeps_old_rows(spark, scratch):
    published = f"{scratch}/published"
    old = spark.createDataFrame(
        [(D(2024, 3, 1), "US", "iOS", "lipstick", "A", "sku", 1, 1, 1, False),
         (D(2024, 3, 2), "US", "iOS", "lipstick", "A", "sku", 2, 2, 2, True)], schemas.EVENT_COUNT)
    append_partitioned(old, published, by=["date"], sort_by=[])
    before = spark_rows(read_current(spark, published, schemas.EVENT_COUNT))
    # The fresh rows fail while being computed, in the middle of the write.
    fresh = old.drop("latest").withColumn("tryout_count", F.when(F.col("save_count") > 0, F.raise_error(
        F.lit("computation failed"))).otherwise(F.col("tryout_count")).cast("bigint"))
    with pytest.raises(Exception):
        rf.publish_feature_report(spark, fresh, published, D(2024, 3, 1), D(2024, 3, 2))
    assert_same_rows(spark_rows(read_current(spark, published, schemas.EVENT_COUNT)), before)


def test_scan_days_reads_only_the_range(spark, scratch):
    from belated.sources.tables import scan_days
    path = f"{scratch}/store"
    rows = [(D(2024, 3, d), f"dev{d}", D(2024, 3, d)) for d in (1, 2, 5, 9)]
    append_partitioned(spark.createDataFrame(rows, schemas.DEVICE_PRESENCE), path)
    got = scan_days(spark, path, schemas.DEVICE_PRESENCE, D(2024, 3, 2), D(2024, 3, 6))
    assert got.columns == schemas.DEVICE_PRESENCE.fieldNames()
    assert sorted(r.f_device_id for r in got.collect()) == ["dev2", "dev5"]
    assert len(got.inputFiles()) == 2
    assert scan_days(spark, path, schemas.DEVICE_PRESENCE, D(2025, 1, 1), D(2025, 1, 3)).count() == 0


def test_scan_arrivals_over_arrival_day_folders(spark, scratch):
    path = f"{scratch}/events"
    feature_fixture(spark).write.partitionBy("received_date").parquet(path)
    got = scan_arrivals(spark, path, "2024-01-10", "2024-01-11")
    assert got.columns == schemas.APP_EVENTS.fieldNames()
    assert {r.received_date for r in got.collect()} == {D(2024, 1, 10), D(2024, 1, 11)}
    assert got.count() == 13
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        got.explain(mode="formatted")
    partition_filters = [line for line in out.getvalue().splitlines() if "PartitionFilters" in line][0]
    assert "2024-01-10" in partition_filters and "2024-01-11" in partition_filters
    assert scan_arrivals(spark, path).count() == 16


def _late_events(spark):
    # Made up for the test: one try-on each of lag 5, 20, 45 and 75 days, all arriving on one day.
    arrival = D(2024, 4, 20)
    return raw_events(spark, [
        {"received_date": arrival, "f_timestamp_day": arrival - dt.timedelta(days=lag), "e_key": stage, "f_country": "US",
         "f_os": "iOS", "f_device_id": f"d{lag}", "e_segment_map": {"lipstick_sku_guid": f"p{lag}"}}
        for lag in (5, 20, 45, 75) for stage in ("YMK_Tryout", "YMK_Capture", "YMK_Save")])


@pytest.mark.parametrize("max_lag,kept", [(10, {5}), (60, {5, 20, 45})])
def test_refreshes_keep_the_callers_late_bound(spark, scratch, max_lag, kept):
    _late_events(spark).write.parquet(f"{scratch}/events")
    day = "2024-04-20"
    report = rf.refresh_features(spark, f"{scratch}/events", f"{scratch}/fs", f"{scratch}/fp", day, max_lag=max_lag)
    assert {r.value for r in report.collect()} - {"All"} == {f"P{lag}" for lag in kept}
    rf.refresh_users(spark, f"{scratch}/events", f"{scratch}/us", f"{scratch}/up", day, max_lag=max_lag)
    assert {r.f_device_id for r in read_parquet(spark, f"{scratch}/us", schemas.DEVICE_PRESENCE).collect()} == {
        f"d{lag}" for lag in kept}


def test_a_stopped_rebuild_keeps_the_old_report(spark, scratch):
    _late_events(spark).write.parquet(f"{scratch}/events")
    store, published = f"{scratch}/store", f"{scratch}/published"
    before = spark_rows(rf.rebuild_features(spark, f"{scratch}/events", store, published))
    # A version without its success mark is what a stop just before the last step leaves.
    os.makedirs(f"{published}/version=000000000002")
    assert_same_rows(spark_rows(read_current(spark, published, schemas.EVENT_COUNT).drop("latest")), before)
    assert current_path(spark, published).endswith("version=000000000001")
    assert_same_rows(spark_rows(rf.rebuild_features(spark, f"{scratch}/events", store, published)), before)
    assert current_path(spark, published).endswith("version=000000000003")


def test_refresh_and_rebuild_read_day_folders(spark, scratch):
    events = feature_fixture(spark)
    events.write.parquet(f"{scratch}/table")
    root = f"{scratch}/land ing%20x"
    for day in [r[0] for r in events.select("received_date").distinct().collect()]:
        events.where(F.col("received_date") == F.lit(day)).drop("received_date").write.parquet(f"{root}/{day}")
    for job, days in ((rf.refresh_features, ("2024-01-09", "2024-02-10")), (rf.rebuild_features, ()), (rf.rebuild_users, ())):
        got = [spark_rows(job(spark, path, f"{scratch}/{job.__name__}{i}/s", f"{scratch}/{job.__name__}{i}/p", *days,
                              day_folders=bool(i))) for i, path in enumerate((f"{scratch}/table", root))]
        assert got[0]
        assert_same_rows(*got)
    with pytest.raises(FileNotFoundError):
        scan_arrival_folders(spark, f"{scratch}/typo")


def test_zero_filled_refreshes_equal_a_rebuild(spark, scratch):
    _late_events(spark).where("e_key <> 'YMK_Save'").write.parquet(f"{scratch}/events")
    options = dict(require_all=False, keep_null_keys=True)
    daily = rf.refresh_features(spark, f"{scratch}/events", f"{scratch}/s1", f"{scratch}/p1", "2024-04-20", **options)
    whole = rf.rebuild_features(spark, f"{scratch}/events", f"{scratch}/s2", f"{scratch}/p2", **options)
    assert daily.count() > 0
    assert_same_rows(spark_rows(daily.drop("latest")), spark_rows(whole))
