"""Each read-only job against its expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from belated.jobs import reports as R
from belated.jobs import reports_sql as Q
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CASES = [
    (R.partial_counts, Q.PARTIAL_COUNTS_SQL),
    (R.merge_partials, Q.MERGE_PARTIALS_SQL),
    (R.funnel, Q.FUNNEL_SQL),
    (R.normalize_products, Q.NORMALIZE_PRODUCTS_SQL),
    (R.feature_name, Q.FEATURE_NAME_SQL),
    (R.product_id, Q.PRODUCT_ID_SQL),
    (R.sku_or_item, Q.SKU_OR_ITEM_SQL),
    (R.cube_with_all, Q.CUBE_WITH_ALL_SQL),
    (R.consolidate, Q.CONSOLIDATE_SQL),
    (R.feature_report, Q.FEATURE_REPORT_SQL),
    (R.feature_report_from_events, Q.FEATURE_REPORT_FROM_EVENTS_SQL),
    (R.funnel_zero_fill, Q.FUNNEL_ZERO_FILL_SQL),
    (R.funnel_keep_null_keys, Q.FUNNEL_KEEP_NULL_KEYS_SQL),
    (R.user_report, Q.USER_REPORT_SQL),
    (R.user_report_from_events, Q.USER_REPORT_FROM_EVENTS_SQL),
    (R.user_report_distinct_devices, Q.USER_REPORT_DISTINCT_DEVICES_SQL),
    (R.user_report_keep_empty, Q.USER_REPORT_KEEP_EMPTY_SQL),
    (R.user_report_full_history, Q.USER_REPORT_FULL_HISTORY_SQL),
    (R.user_report_whole_weeks, Q.USER_REPORT_WHOLE_WEEKS_SQL),
    (R.user_report_all_options, Q.USER_REPORT_ALL_OPTIONS_SQL),
    (R.distinct_presence, Q.DISTINCT_PRESENCE_SQL),
    (R.daily_active, Q.DAILY_ACTIVE_SQL),
    (R.weekly_active, Q.WEEKLY_ACTIVE_SQL),
    (R.first_seen, Q.FIRST_SEEN_SQL),
    (R.new_users, Q.NEW_USERS_SQL),
    (R.join_active_new, Q.JOIN_ACTIVE_NEW_SQL),
    (R.stack_grains, Q.STACK_GRAINS_SQL),
    (R.order_report, Q.ORDER_REPORT_SQL),
    (R.project_events, Q.PROJECT_EVENTS_SQL),
    (R.drop_late, Q.DROP_LATE_SQL),
    (R.affected_window, Q.AFFECTED_WINDOW_SQL),
    (R.keep_keys, Q.KEEP_KEYS_SQL),
    (R.select_stage, Q.SELECT_STAGE_SQL),
    (R.explode_properties, Q.EXPLODE_PROPERTIES_SQL),
    (R.explode_distinct_tokens, Q.EXPLODE_DISTINCT_TOKENS_SQL),
    (R.arrival_lag, Q.ARRIVAL_LAG_SQL),
    (R.week_start, Q.WEEK_START_SQL),
    (R.scan_arrivals, Q.SCAN_ARRIVALS_SQL),
    (R.scan_partitioned, Q.SCAN_PARTITIONED_SQL),
    (R.arrival_lag_profile, Q.ARRIVAL_LAG_PROFILE_SQL),
    (R.arrival_day_quality, Q.ARRIVAL_DAY_QUALITY_SQL),
    (R.brand_funnel, Q.BRAND_FUNNEL_SQL),
    (R.unknown_products, Q.UNKNOWN_PRODUCTS_SQL),
    (R.top_tried_products, Q.TOP_TRIED_PRODUCTS_SQL),
    (R.retired_product_mentions, Q.RETIRED_PRODUCT_MENTIONS_SQL),
    (R.funnel_by_app_version, Q.FUNNEL_BY_APP_VERSION_SQL),
    (R.retention, Q.RETENTION_SQL),
    (R.user_report_by_market, Q.USER_REPORT_BY_MARKET_SQL),
    (R.rolling_active_devices, Q.ROLLING_ACTIVE_DEVICES_SQL),
    (R.device_funnel_in_order, Q.DEVICE_FUNNEL_IN_ORDER_SQL),
    (R.funnel_conversion_rates, Q.FUNNEL_CONVERSION_RATES_SQL),
    (R.app_sessions, Q.APP_SESSIONS_SQL),
    (R.products_tried_together, Q.PRODUCTS_TRIED_TOGETHER_SQL),
    (R.audit_feature_store, Q.AUDIT_FEATURE_STORE_SQL),
    (R.feature_report_changes, Q.FEATURE_REPORT_CHANGES_SQL),
    (R.nowcast_active_devices, Q.NOWCAST_ACTIVE_DEVICES_SQL),
]

ORDERED = {R.user_report, R.user_report_from_events, R.user_report_distinct_devices, R.user_report_keep_empty,
           R.user_report_full_history, R.user_report_whole_weeks, R.user_report_all_options, R.order_report}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    df = job(spark, tables_dir)
    cols, expected = duck_rows(tables_dir, sql)
    assert df.columns == cols
    actual = spark_rows(df)
    assert_same_rows(actual, expected)
    if job in ORDERED:
        keys = [(r[0], r[1]) for r in actual]
        assert keys == sorted(keys)
