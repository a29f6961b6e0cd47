"""Stream handlers: resume after a stop, replayed batches, repeated uploads."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from belated import schemas
from belated.plans import features as fp
from belated.plans import users as up
from belated.sources.tables import read_parquet
from belated.streaming import stream as st
from tests.fixtures import D, feature_fixture, user_fixture
from tests.helpers import assert_same_rows, spark_rows


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="belated-stream-")


def _land(df, landing):
    df.coalesce(1).write.mode("append").partitionBy("received_date").parquet(landing)


def test_feature_stream_resumes_after_stop(spark, work):
    events = feature_fixture(spark)
    landing, store, report, ckpt = f"{work}/landing", f"{work}/store", f"{work}/report", f"{work}/ckpt"
    early = events.where(F.col("received_date") <= F.lit(D(2024, 1, 10)))
    late = events.where(F.col("received_date") > F.lit(D(2024, 1, 10)))
    handler = st.FeatureStoreUpdate(store, report=report)
    _land(early, landing)
    st.run_available(st.event_stream(spark, landing, 1), handler, ckpt)
    _land(late, landing)
    st.run_available(st.event_stream(spark, landing, 1), handler, ckpt)
    assert_same_rows(spark_rows(st.current_partials(spark, store)), spark_rows(fp.feature_partials(events)))
    expected = fp.report_from_partials(fp.feature_partials(events))
    assert_same_rows(spark_rows(read_parquet(spark, report, schemas.FEATURE_REPORT)), spark_rows(expected))


def test_replayed_batch_counts_once(spark, work):
    events = feature_fixture(spark)
    handler = st.FeatureStoreUpdate(f"{work}/store")
    handler(events, 0)
    handler(events, 0)
    assert_same_rows(spark_rows(st.current_partials(spark, f"{work}/store")), spark_rows(fp.feature_partials(events)))


def test_batches_are_stored_small_and_read_back_alone(spark, work):
    events = feature_fixture(spark)
    early = events.where(F.col("received_date") <= F.lit(D(2024, 1, 10)))
    late = events.where(F.col("received_date") > F.lit(D(2024, 1, 10)))
    store = f"{work}/store"
    handler = st.FeatureStoreUpdate(store)
    handler(early, 0)
    handler(late, 1)
    files = [pq.ParquetFile(path).metadata for path in Path(store).rglob("*.parquet")]
    assert {file.row_group(0).column(0).compression for file in files} == {"ZSTD"}
    second = st.read_store(spark, store, schemas.FEATURE_PARTIALS, batch_id=1).drop(st.BATCH)
    assert_same_rows(spark_rows(second.select("value", "count")), spark_rows(fp.feature_partials(late).select("value", "count")))
    assert st.read_store(spark, store, schemas.FEATURE_PARTIALS, batch_id=2).isEmpty()


def test_repeated_upload_in_later_batch_adds_no_presence(spark, work):
    events = user_fixture(spark)
    landing, store, daily, report = f"{work}/landing", f"{work}/store", f"{work}/daily", f"{work}/report"
    _land(events, landing)
    _land(events.where(F.col("received_date") == F.lit(D(2024, 1, 1))), landing)
    handler = st.PresenceStoreUpdate(store, daily=daily, report=report, first_seen=f"{work}/first_seen")
    st.run_available(st.event_stream(spark, landing, 2), handler, f"{work}/ckpt")
    presence = up.presence_rows(events)
    stored = st.current_presence(spark, store)
    assert stored.count() == presence.count() == 9
    assert_same_rows(spark_rows(stored), spark_rows(presence))
    expected = up.user_report_all(presence)
    assert_same_rows(spark_rows(read_parquet(spark, report, schemas.USER_REPORT)), spark_rows(expected))
    daily_schema = T.StructType([schemas.USER_REPORT["date"], schemas.USER_REPORT["active_users_count"]])
    counts = {r.date: r.active_users_count for r in read_parquet(spark, daily, daily_schema).collect()}
    assert counts[D(2024, 1, 1)] == 3
