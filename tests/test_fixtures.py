"""Exact outputs of the two reports on hand-made events, and the id-splitting rules."""

from __future__ import annotations

import datetime as dt
import itertools
import re

from pyspark.sql import functions as F

from belated import schemas
from belated.operators import events as ev
from belated.operators import features as fe
from belated.plans import features as fp
from belated.plans import users as up
from tests.fixtures import D, feature_fixture, raw_events, user_fixture
from tests.helpers import assert_same_rows, spark_rows

DAY = D(2024, 1, 10)


def test_feature_ingest_counts(spark):
    partials = fp.feature_partials(feature_fixture(spark))
    assert partials.count() == 15
    assert fe.merge_partials(partials).count() == 13
    got = {(r.e_key, r.value, r.received_date): r["count"] for r in partials.where(F.col("feature") == "lipstick_sku_guid").collect()}
    assert got[("YMK_Tryout", "a", D(2024, 1, 10))] == 1
    assert got[("YMK_Tryout", "b", D(2024, 1, 10))] == 1
    assert got[("YMK_Save", "a", D(2024, 2, 9))] == 1
    assert ("YMK_Save", "a", D(2024, 2, 10)) not in got
    assert ("YMK_Tryout", "a", D(2024, 1, 9)) not in got
    assert got[("Other", "a", D(2024, 1, 10))] == 1


def test_normalised_funnel_rows(spark):
    partials = fp.feature_partials(feature_fixture(spark))
    window = ev.affected_window(partials, DAY, DAY)
    rows = spark_rows(fe.normalize_products(fe.funnel(window)))
    assert_same_rows(rows, [
        (DAY, "US", "iOS", "lipstick", "A", "sku", 2, 1, 2),
        (DAY, "JP", "Android", "face", "X", "item", 1, 1, 1),
    ])


def test_feature_report_totals(spark):
    partials = fp.feature_partials(feature_fixture(spark))
    report = fp.feature_report(partials, DAY, DAY)
    rows = spark_rows(report)
    assert len(rows) == 32
    by_kind = {}
    for r in rows:
        by_kind.setdefault(r[5], set()).add(r[6:])
    assert by_kind == {"sku": {(2, 1, 2)}, "item": {(1, 1, 1)}}
    total = [r for r in rows if r[1:5] == ("All", "All", "All", "All")]
    assert sorted(total) == [(DAY, "All", "All", "All", "All", "item", 1, 1, 1),
                             (DAY, "All", "All", "All", "All", "sku", 2, 1, 2)]


def test_report_from_events_equals_report_from_partials(spark):
    events = feature_fixture(spark)
    a = spark_rows(fp.feature_report_from_events(events, DAY, DAY))
    b = spark_rows(fp.feature_report(fp.feature_partials(events), DAY, DAY))
    assert_same_rows(a, b)


def test_cube_equals_fused_totals(spark):
    partials = fp.feature_partials(feature_fixture(spark))
    normalized = fe.normalize_products(fe.funnel(partials))
    assert_same_rows(spark_rows(fe.consolidate(fe.cube_with_all(normalized))),
                     spark_rows(fe.report_totals(normalized)))
    cube = fe.cube_with_all(normalized)
    assert sorted(r.grouping_id for r in cube.where(F.col("sku_or_item") == "sku").collect()) == list(range(16))


def test_totals_made_in_place_equal_the_cube(spark):
    texts = ["All", "x", None]
    cells = [(DAY, country, os, feature, value, kind, n % 7, n % 3 or None, n)
             for n, (country, os, feature, value, kind) in enumerate(
                 itertools.product(texts, texts, ["All", "wig"], ["All", "P", "Q"], ["sku", "item"])) if n % 5]
    normalized = spark.createDataFrame(cells + cells[::4], schemas.FEATURE_REPORT)
    assert_same_rows(spark_rows(fe.report_totals_in_place(normalized)),
                     spark_rows(fe.consolidate(fe.cube_with_all(normalized))))


def test_report_moves_cells_by_product_and_not_their_totals(spark):
    report = fp.report_from_partials(fp.feature_partials(feature_fixture(spark)))
    moved = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", report._jdf.queryExecution().executedPlan().toString())
    by_columns = [re.findall(r"(\w+)#", keys) for keys in moved]
    assert ["date", "sku_or_item", "value"] in by_columns
    # All totals that keep the product id are made where its cells met.
    assert not any({"country", "value", "sku_or_item"} <= set(columns) for columns in by_columns)


def test_zero_fill_and_null_keys(spark):
    partials = fp.feature_partials(feature_fixture(spark))
    filled = {r[:6]: r[6:] for r in spark_rows(fp.feature_report(partials, DAY, DAY, require_all=False))}
    assert filled[(DAY, "US", "iOS", "lipstick", "B", "sku")] == (1, 1, 0)
    assert filled[(DAY, "US", "iOS", "lipstick", "A", "sku")] == (2, 2, 2)
    kept = {r[:6]: r[6:] for r in spark_rows(fp.feature_report(partials, DAY, DAY, keep_null_keys=True))}
    assert kept[(DAY, None, "iOS", "face", "X", "item")] == (1, 1, 1)
    assert kept[(DAY, "All", "All", "face", "X", "item")] == (2, 2, 2)


def test_real_country_named_all_adds_to_total(spark):
    m = {"lipstick_sku_guid": "p"}
    rows = [{"received_date": DAY, "f_timestamp_day": DAY, "e_key": s, "e_segment_map": m, "f_country": c,
             "f_os": "iOS"} for c in ("All", "US") for s in ("YMK_Tryout", "YMK_Capture", "YMK_Save")]
    report = {r[:6]: r[6:] for r in spark_rows(fp.feature_report_from_events(raw_events(spark, rows), DAY, DAY))}
    assert report[(DAY, "All", "iOS", "lipstick", "P", "sku")] == (3, 3, 3)
    assert report[(DAY, "US", "iOS", "lipstick", "P", "sku")] == (1, 1, 1)


TOKEN_CASES = [
    ("a^b^a", ["a", "b"]),
    ("a^", ["a"]),
    ("a^^", ["a"]),
    ("^a", ["", "a"]),
    ("a^^b", ["", "a", "b"]),
    ("a^A", ["A", "a"]),
    ("", [""]),
    ("^", []),
    ("^^", []),
    ("a^^\n", ["", "\n", "a"]),
    (" a ^a", [" a ", "a"]),
]


def test_token_rules(spark):
    rows = [{"received_date": DAY, "f_timestamp_day": DAY, "e_key": "YMK_Tryout", "event_id": i,
             "e_segment_map": {"lipstick_sku_guid": v, "screen": "home", "Lipstick_sku_guid": "z"}}
            for i, (v, _) in enumerate(TOKEN_CASES)]
    rows.append({"received_date": DAY, "f_timestamp_day": DAY, "event_id": 99,
                 "e_segment_map": {"lipstick_sku_guid": None}})
    tokens = ev.explode_distinct_tokens(raw_events(spark, rows))
    got = {}
    for r in tokens.collect():
        got.setdefault(r.event_id, []).append(r.token)
    for i, (_, expected) in enumerate(TOKEN_CASES):
        assert sorted(got.get(i, [])) == expected, TOKEN_CASES[i]
    assert 99 not in got


def test_keep_keys_and_properties(spark):
    rows = [{"received_date": DAY, "event_id": 1, "e_segment_map": {"lipstick_sku_guid": None, "screen": "x",
                                                                     "mascara_sku_guid": "m"}},
            {"received_date": DAY, "event_id": 2, "e_segment_map": None},
            {"received_date": DAY, "event_id": 3, "e_segment_map": {}}]
    events = raw_events(spark, rows)
    kept = {r.event_id: r.product_map for r in ev.keep_keys(events).collect()}
    assert kept == {1: {"lipstick_sku_guid": None}, 2: None, 3: {}}
    props = sorted((r.event_id, r.key) for r in ev.explode_properties(events).collect())
    assert props == [(1, "lipstick_sku_guid"), (1, "mascara_sku_guid"), (1, "screen")]


def test_quarantine_reasons(spark):
    rows = [{"received_date": DAY, "f_timestamp_day": None},
            {"received_date": DAY, "f_timestamp_day": DAY + dt.timedelta(days=1)},
            {"received_date": DAY, "f_timestamp_day": DAY - dt.timedelta(days=31)},
            {"received_date": DAY, "f_timestamp_day": DAY - dt.timedelta(days=30)},
            {"received_date": DAY, "f_timestamp_day": DAY}]
    out = sorted(r.reason for r in ev.late_event_quarantine(raw_events(spark, rows)).collect())
    assert out == ["future", "too_late", "undated"]


def test_user_report_default(spark):
    presence = up.presence_rows(user_fixture(spark))
    assert presence.count() == 9
    rows = spark_rows(up.user_report(presence, DAY, DAY))
    assert rows == [
        (D(2024, 1, 1), "daily", 3, 2),
        (D(2024, 1, 1), "weekly", 3, 3),
        (D(2024, 1, 7), "daily", 1, 1),
        (D(2024, 1, 8), "daily", 2, 1),
        (D(2024, 1, 8), "weekly", 2, 1),
    ]


def test_user_report_all_options(spark):
    presence = up.presence_rows(user_fixture(spark))
    rows = spark_rows(up.user_report(presence, DAY, DAY, distinct_devices=True, keep_empty=True,
                                     full_history=True, whole_weeks=True))
    assert rows == [
        (D(2024, 1, 1), "daily", 2, 1),
        (D(2024, 1, 1), "weekly", 3, 2),
        (D(2024, 1, 2), "daily", 1, 0),
        (D(2024, 1, 7), "daily", 1, 1),
        (D(2024, 1, 8), "daily", 2, 1),
        (D(2024, 1, 8), "weekly", 3, 2),
    ]


def test_new_never_exceeds_active(spark, sf01):
    from belated.jobs import reports as R
    for job in (R.user_report, R.user_report_all_options, R.user_report_full_history):
        for r in job(spark, sf01).collect():
            assert 0 <= r.new_users_count <= r.active_users_count


def test_total_cell_is_sum_of_base_cells(spark, sf01):
    from belated.jobs import reports as R
    report = R.feature_report(spark, sf01)
    base = (report.where((F.col("country") != "All") & (F.col("os") != "All") & (F.col("feature") != "All")
                         & (F.col("value") != "All")).groupBy("date", "sku_or_item").agg(F.sum("tryout_count").alias("t")))
    total = report.where((F.col("country") == "All") & (F.col("os") == "All") & (F.col("feature") == "All")
                         & (F.col("value") == "All")).select("date", "sku_or_item", F.col("tryout_count").alias("t"))
    assert_same_rows(spark_rows(base), spark_rows(total))


def test_token_rules_with_a_longer_separator(spark):
    from belated.functions.products import distinct_tokens
    cases = [("a||b||a", ["a", "b"]), ("a||", ["a"]), ("||", []), ("||a", ["", "a"]), ("", [""]), ("a|b", ["a|b"])]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v string")
    got = [sorted(r.t) for r in df.select(distinct_tokens("v", "||").alias("t")).collect()]
    assert got == [e for _, e in cases]


def test_quality_counts_do_not_depend_on_ansi_mode(spark):
    from belated.operators.quality import arrival_day_quality
    rows = [{"received_date": DAY, "f_timestamp_day": DAY, "event_id": 1, "e_segment_map": None},
            {"received_date": DAY, "f_timestamp_day": DAY, "event_id": 1, "e_segment_map": {"lipstick_sku_guid": None}}]
    events = raw_events(spark, rows)
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            r = arrival_day_quality(events).collect()[0]
            assert (r.row_count, r.null_map_rows, r.null_value_entries, r.repeated_rows) == (2, 1, 1, 1)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_retention_on_fixture(spark):
    from belated.operators.users import retention
    rows = {r.date: (r.new_users_count, r.retained_7d, r.retained_30d)
            for r in retention(up.presence_rows(user_fixture(spark))).collect()}
    # d2 first seen 2023-12-10, back on 2024-01-01 (22 days later); d1 first seen 2024-01-01,
    # back on 01-02 and 01-08; d3, d4 and the null device are never seen again.
    assert rows == {D(2023, 12, 10): (1, 0, 1), D(2024, 1, 1): (1, 1, 1), D(2024, 1, 7): (1, 0, 0),
                    D(2024, 1, 8): (1, 0, 0), D(2024, 1, 11): (1, 0, 0)}
