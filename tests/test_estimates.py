"""Approximate queries checked against brute-force exact answers computed by DuckDB."""

from __future__ import annotations

import pytest

from belated.jobs import reports as R
from tests.helpers import duck_rows

KEPT = """SELECT * FROM app_events WHERE f_timestamp_day IS NOT NULL
          AND date_diff('day', f_timestamp_day, received_date) BETWEEN 0 AND 30"""


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("grain", ["daily", "weekly"])
def test_active_estimates_within_five_percent(spark, request, folder, grain):
    tables_dir = request.getfixturevalue(folder)
    period = "f_timestamp_day" if grain == "daily" else "date_trunc('week', f_timestamp_day)::DATE"
    _, exact = duck_rows(tables_dir, f"""
        SELECT {period} AS date, count(DISTINCT f_device_id) + max(CASE WHEN f_device_id IS NULL THEN 1 ELSE 0 END)
        FROM ({KEPT}) GROUP BY 1""")
    job = R.approx_daily_active if grain == "daily" else R.approx_weekly_active
    est = {r.date: r.active_devices_estimate for r in job(spark, tables_dir).collect()}
    assert set(est) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(est[day] - n) <= 0.05 * n, (day, est[day], n)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_lag_quantiles_meet_rank_bounds(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    _, lags = duck_rows(tables_dir, """
        SELECT f_timestamp_day, list(date_diff('day', f_timestamp_day, received_date))
        FROM app_events WHERE f_timestamp_day IS NOT NULL GROUP BY 1""")
    by_day = {d: list(v) for d, v in lags}
    got = {r.date: (r.lag_p50, r.lag_p90, r.lag_p99) for r in R.arrival_lag_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[day]):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * n
