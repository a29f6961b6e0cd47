"""Store-maintaining jobs against SQL that states the resulting tables directly."""

from __future__ import annotations

import pytest

from belated.jobs import storage as S
from belated.jobs import storage_sql as Q
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CASES = [
    (S.feature_ingest, Q.FEATURE_INGEST_SQL),
    (S.user_ingest, Q.USER_INGEST_SQL),
    (S.append_partitioned, Q.APPEND_PARTITIONED_SQL),
    (S.replace_arrivals, Q.REPLACE_ARRIVALS_SQL),
    (S.replace_date_range, Q.REPLACE_DATE_RANGE_SQL),
    (S.feature_refresh, Q.FEATURE_REFRESH_SQL),
    (S.user_refresh, Q.USER_REFRESH_SQL),
    (S.feature_rebuild, Q.FEATURE_REBUILD_SQL),
    (S.user_rebuild, Q.USER_REBUILD_SQL),
    (S.repair_user_report, Q.REPAIR_USER_REPORT_SQL),
    (S.deduplicate_events, Q.DEDUPLICATE_EVENTS_SQL),
    (S.late_event_quarantine, Q.LATE_EVENT_QUARANTINE_SQL),
    (S.user_backfill, Q.USER_BACKFILL_SQL),
    (S.sequential_feature_refresh, Q.SEQUENTIAL_FEATURE_REFRESH_SQL),
    (S.sequential_user_refresh, Q.SEQUENTIAL_USER_REFRESH_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_storage_job_matches_its_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    df = job(spark, tables_dir)
    cols, expected = duck_rows(tables_dir, sql)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected)
