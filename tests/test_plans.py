"""Physical-plan properties: no Python in the plans, filters reach the scan, one cube expansion."""

from __future__ import annotations

import contextlib
import io
import re
import tempfile

import pytest

from belated import schemas
from belated.jobs import reports as R
from belated.operators import events as ev
from belated.sources.store import write_partitioned
from belated.sources.tables import read_table, scan_partitioned


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOBS = [R.feature_report_from_events, R.feature_report, R.user_report, R.user_report_all_options,
        R.partial_counts, R.explode_distinct_tokens, R.arrival_day_quality, R.approx_daily_active,
        R.cube_with_all, R.brand_funnel]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf01, job):
    text = plan_text(job(spark, sf01))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_report_window_reaches_the_scan(spark, sf01):
    text = plan_text(R.feature_report_from_events(spark, sf01))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    for expected in ("GreaterThanOrEqual(received_date,2024-01-31)", "LessThanOrEqual(received_date,2024-04-06)",
                     "GreaterThanOrEqual(f_timestamp_day,2024-01-31)", "LessThanOrEqual(f_timestamp_day,2024-03-07)",
                     "In(e_key"):
        assert expected in pushed
    assert "ReadSchema: struct<e_key:string,f_timestamp_day:date,e_segment_map" in text
    assert "f_device_id" not in [l for l in text.splitlines() if "ReadSchema" in l][0]


def test_report_from_events_has_two_shuffles(spark, sf01):
    text = plan_text(R.feature_report_from_events(spark, sf01))
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 2


def test_cube_is_one_expand(spark, sf01):
    text = plan_text(R.cube_with_all(spark, sf01))
    assert len(re.findall(r"^\(\d+\) Expand", text, re.M)) == 1


def test_store_window_prunes_partitions(spark, sf01):
    path = tempfile.mkdtemp(prefix="belated-plan-") + "/store"
    write_partitioned(read_table(spark, sf01, "feature_partials"), path)
    windowed = ev.affected_window(scan_partitioned(spark, path, schemas.FEATURE_PARTIALS), "2024-03-01", "2024-03-07")
    text = plan_text(windowed)
    partition_filters = [l for l in text.splitlines() if "PartitionFilters" in l][0]
    assert "received_date" in partition_filters and "2024-04-06" in partition_filters


@pytest.mark.parametrize("job,scans", [(R.user_report, 1), (R.user_report_from_events, 1), (R.user_report_full_history, 1),
                                       (R.user_report_whole_weeks, 2), (R.retention, 1)], ids=lambda v: getattr(v, "__name__", v))
def test_user_reports_read_their_source_once(spark, sf01, job, scans):
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan_text(job(spark, sf01)), re.M)) == scans
