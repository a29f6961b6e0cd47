"""Expected-result SQL for the store-maintaining jobs, in DuckDB's dialect.

Each statement states the table a job leaves behind directly from the source
tables: the store with the arrival days replaced, then the published report
with the affected rows swapped.  Arrivals 2024-03-01 to 2024-03-07 restate
event days from 2024-01-31 (weeks from Monday 2024-01-29).
"""

import datetime as dt

from belated.jobs.reports_sql import (_CONSOLIDATED, _CUBE, _KEPT, _NORMALIZED, _PARTIALS_FROM_EVENTS, _TOKENS,
                                      _funnel, _user_report)

_FRESH_PARTIALS = (_KEPT.replace("kept AS (", "kept_all AS (") + """,
kept AS (SELECT * FROM kept_all WHERE received_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-07'),
""" + _TOKENS + ",\n" + _PARTIALS_FROM_EVENTS)

FEATURE_INGEST_SQL = "WITH " + _FRESH_PARTIALS + "\nSELECT * FROM partials"

APPEND_PARTITIONED_SQL = ("WITH " + _FRESH_PARTIALS
                          + "\nSELECT * FROM feature_partials UNION ALL SELECT * FROM partials")

_REPLACED_STORE = _FRESH_PARTIALS + """,
store AS (
  SELECT * FROM feature_partials WHERE received_date NOT BETWEEN DATE '2024-03-01' AND DATE '2024-03-07'
  UNION ALL SELECT * FROM partials
)"""

REPLACE_ARRIVALS_SQL = "WITH " + _REPLACED_STORE + "\nSELECT * FROM store"

_WINDOWED_STORE = """windowed AS (
  SELECT * FROM store
  WHERE date BETWEEN DATE '2024-01-31' AND DATE '2024-03-07'
    AND received_date BETWEEN DATE '2024-01-31' AND DATE '2024-04-06'
)"""

_PUBLISHED_FEATURES = """
SELECT * FROM event_count WHERE date NOT BETWEEN DATE '2024-01-31' AND DATE '2024-03-07'
UNION ALL
SELECT *, true AS latest FROM (""" + _CONSOLIDATED + ")"

REPLACE_DATE_RANGE_SQL = ("WITH store AS (SELECT * FROM feature_partials),\n" + _WINDOWED_STORE + ",\n"
                          + _funnel("windowed") + ",\n" + _NORMALIZED + ",\n" + _CUBE + _PUBLISHED_FEATURES)

FEATURE_REFRESH_SQL = ("WITH " + _REPLACED_STORE + ",\n" + _WINDOWED_STORE + ",\n" + _funnel("windowed") + ",\n"
                       + _NORMALIZED + ",\n" + _CUBE + _PUBLISHED_FEATURES)

FEATURE_REBUILD_SQL = ("WITH " + _KEPT + ",\n" + _TOKENS + ",\n" + _PARTIALS_FROM_EVENTS + ",\n"
                       + _funnel("partials") + ",\n" + _NORMALIZED + ",\n" + _CUBE + _CONSOLIDATED)

_FRESH_PRESENCE = """fresh_presence AS (
  SELECT DISTINCT f_timestamp_day AS date, f_device_id, received_date FROM app_events
  WHERE received_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-07'
    AND f_timestamp_day IS NOT NULL AND date_diff('day', f_timestamp_day, received_date) BETWEEN 0 AND 30
)"""

USER_INGEST_SQL = "WITH " + _FRESH_PRESENCE + "\nSELECT * FROM fresh_presence"

_USER_STORE = _FRESH_PRESENCE + """,
store AS (
  SELECT * FROM device_presence WHERE received_date NOT BETWEEN DATE '2024-03-01' AND DATE '2024-03-07'
  UNION ALL SELECT * FROM fresh_presence
),
p AS (
  SELECT DISTINCT date, f_device_id, received_date FROM store
  WHERE date BETWEEN DATE '2024-01-31' AND DATE '2024-03-07'
    AND received_date BETWEEN DATE '2024-01-31' AND DATE '2024-04-06'
)"""

USER_REFRESH_SQL = """
SELECT * FROM active_users
WHERE NOT ((duration = 'daily' AND date BETWEEN DATE '2024-01-31' AND DATE '2024-03-07')
        OR (duration = 'weekly' AND date BETWEEN DATE '2024-01-29' AND DATE '2024-03-07'))
UNION ALL
SELECT *, true AS latest FROM (""" + _user_report(_USER_STORE).replace("ORDER BY date, duration", "") + ")"

USER_REBUILD_SQL = _user_report("""p AS (
  SELECT DISTINCT f_timestamp_day AS date, f_device_id, received_date FROM app_events
  WHERE f_timestamp_day IS NOT NULL AND date_diff('day', f_timestamp_day, received_date) BETWEEN 0 AND 30
)""")

LATE_EVENT_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN f_timestamp_day IS NULL THEN 'undated'
                 WHEN date_diff('day', f_timestamp_day, received_date) < 0 THEN 'future'
                 WHEN date_diff('day', f_timestamp_day, received_date) > 30 THEN 'too_late' END AS reason
  FROM app_events
) WHERE reason IS NOT NULL
"""

_BACKFILL_STORE = """fresh_presence AS (
  SELECT DISTINCT f_timestamp_day AS date, f_device_id, received_date FROM app_events
  WHERE received_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-07'
    AND f_timestamp_day IS NOT NULL AND date_diff('day', f_timestamp_day, received_date) BETWEEN 0 AND 30
),
store AS (
  SELECT * FROM device_presence WHERE received_date NOT BETWEEN DATE '2024-02-01' AND DATE '2024-02-07'
  UNION ALL SELECT * FROM fresh_presence
),
newest AS (SELECT max(date) AS l FROM store),
bounds AS (
  SELECT DATE '2024-01-02' AS lo, l AS hi, DATE '2024-01-01' AS wlo,
         (date_trunc('week', l)::DATE + 6) AS whi FROM newest
),
p AS (
  SELECT DISTINCT s.date, s.f_device_id, s.received_date FROM store s, bounds b
  WHERE s.date BETWEEN b.lo AND b.hi AND s.received_date BETWEEN b.lo AND b.hi + 30
),
pw AS (
  SELECT DISTINCT s.date, s.f_device_id, s.received_date FROM store s, bounds b
  WHERE s.date BETWEEN b.wlo AND b.whi AND s.received_date BETWEEN b.wlo AND b.whi + 30
)"""

_BACKFILL_FRESH = _user_report(_BACKFILL_STORE, daily_active="distinct_devices", daily_new_from="store",
                               weekly_from="pw", weekly_new_from="store", join="LEFT JOIN")

USER_BACKFILL_SQL = "WITH fresh AS (" + _BACKFILL_FRESH.replace("ORDER BY date, duration", "") + """)
SELECT * FROM active_users
WHERE (duration = 'daily' AND date < DATE '2024-01-02') OR (duration = 'weekly' AND date < DATE '2024-01-01')
UNION ALL
SELECT *, true AS latest FROM fresh
"""


# --- one refresh per arrival day, 2024-03-01 through 2024-03-07 in order ----------------------------

def _feature_report_over(source: str, lo: str, hi: str, rhi: str) -> str:
    """Feature report SQL for event days ``lo``..``hi`` of ``source``, arrivals ``lo``..``rhi``."""
    windowed = f"""windowed AS (
  SELECT * FROM {source}
  WHERE date BETWEEN DATE '{lo}' AND DATE '{hi}' AND received_date BETWEEN DATE '{lo}' AND DATE '{rhi}'
)"""
    return "WITH " + windowed + ",\n" + _funnel("windowed") + ",\n" + _NORMALIZED + ",\n" + _CUBE + _CONSOLIDATED


def _fresh_partials_of(day: str) -> str:
    kept = f"""kept AS (
  SELECT * FROM app_events
  WHERE received_date = DATE '{day}' AND f_timestamp_day IS NOT NULL
    AND date_diff('day', f_timestamp_day, received_date) BETWEEN 0 AND 30
)"""
    return "WITH " + kept + ",\n" + _TOKENS + ",\n" + _PARTIALS_FROM_EVENTS + "\nSELECT * FROM partials"


def _shift(day: str, days: int) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=days)).isoformat()


def _monday(day: str) -> str:
    d = dt.date.fromisoformat(day)
    return (d - dt.timedelta(days=d.weekday())).isoformat()


_SEQUENTIAL_DAYS = [f"2024-03-0{i}" for i in range(1, 8)]


def _sequential_feature_refresh() -> str:
    ctes = ["store_0 AS MATERIALIZED (SELECT * FROM feature_partials)",
            "published_0 AS MATERIALIZED (SELECT * FROM event_count)"]
    for k, day in enumerate(_SEQUENTIAL_DAYS, start=1):
        lo, rhi = _shift(day, -30), _shift(day, 30)
        ctes.append(f"""store_{k} AS MATERIALIZED (
  SELECT * FROM store_{k - 1} WHERE received_date <> DATE '{day}'
  UNION ALL SELECT * FROM ({_fresh_partials_of(day)})
)""")
        ctes.append(f"""published_{k} AS MATERIALIZED (
  SELECT * FROM published_{k - 1} WHERE date NOT BETWEEN DATE '{lo}' AND DATE '{day}'
  UNION ALL SELECT *, true AS latest FROM ({_feature_report_over(f"store_{k}", lo, day, rhi)})
)""")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM published_{len(_SEQUENTIAL_DAYS)}"


def _sequential_user_refresh() -> str:
    ctes = ["store_0 AS MATERIALIZED (SELECT * FROM device_presence)",
            "published_0 AS MATERIALIZED (SELECT * FROM active_users)"]
    for k, day in enumerate(_SEQUENTIAL_DAYS, start=1):
        lo, rhi = _shift(day, -30), _shift(day, 30)
        presence = f"""p AS (
  SELECT DISTINCT date, f_device_id, received_date FROM store_{k}
  WHERE date BETWEEN DATE '{lo}' AND DATE '{day}' AND received_date BETWEEN DATE '{lo}' AND DATE '{rhi}'
)"""
        report = _user_report(presence).replace("ORDER BY date, duration", "")
        ctes.append(f"""store_{k} AS MATERIALIZED (
  SELECT * FROM store_{k - 1} WHERE received_date <> DATE '{day}'
  UNION ALL
  SELECT DISTINCT f_timestamp_day AS date, f_device_id, received_date FROM app_events
  WHERE received_date = DATE '{day}' AND f_timestamp_day IS NOT NULL
    AND date_diff('day', f_timestamp_day, received_date) BETWEEN 0 AND 30
)""")
        ctes.append(f"""published_{k} AS MATERIALIZED (
  SELECT * FROM published_{k - 1}
  WHERE NOT ((duration = 'daily' AND date BETWEEN DATE '{lo}' AND DATE '{day}')
          OR (duration = 'weekly' AND date BETWEEN DATE '{_monday(lo)}' AND DATE '{day}'))
  UNION ALL SELECT *, true AS latest FROM ({report})
)""")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM published_{len(_SEQUENTIAL_DAYS)}"


SEQUENTIAL_FEATURE_REFRESH_SQL = _sequential_feature_refresh()

SEQUENTIAL_USER_REFRESH_SQL = _sequential_user_refresh()

REPAIR_USER_REPORT_SQL = """
WITH sound AS (
  SELECT date, duration FROM active_users GROUP BY date, duration HAVING count(*) = 1 AND bool_and(latest)
)
SELECT active_users.* FROM active_users SEMI JOIN sound USING (date, duration)
UNION ALL
SELECT fresh.*, true FROM (""" + _user_report("p AS (SELECT DISTINCT date, f_device_id, received_date FROM device_presence)"
                                              ).replace("ORDER BY date, duration", "") + """) fresh
ANTI JOIN sound USING (date, duration)
"""

# Copies of one arrival are equal in their counted columns, so any of them may stand for the event.
DEDUPLICATE_EVENTS_SQL = """
SELECT * FROM app_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_date) = 1
"""
