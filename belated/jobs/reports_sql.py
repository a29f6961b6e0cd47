"""Expected-result SQL for the read-only jobs, in DuckDB's dialect, over views named after the tables.

Each statement spells its job out the plain way (stage joins, a grouped cube,
explicit distincts), independent of the Spark plans in ``reports.py``, so that
tests can compare the two.  The week restated is arrivals 2024-03-01 to
2024-03-07: event days 2024-01-31 to 2024-03-07, arrivals up to 2024-04-06.
"""

# The product property keys, as an SQL list.
_PRODUCT_KEYS_SQL = """(
  'eyeshadow_item_guid_list', 'face_contour_item_guid_list', 'eyeshadow_sku_guid_list',
  'lipstick_sku_guid', 'blush_sku_guid', 'eyebrows_sku_guid', 'eyecolor_sku_guid',
  'eyelashes_sku_guid', 'eyeliner_sku_guid', 'foundation_sku_guid', 'wig_sku_guid',
  'eyewear_sku_guid', 'headband_sku_guid', 'necklace_sku_guid', 'earrings_sku_guid',
  'fakeeyelashes_sku_guid', 'haircolor_sku_guid', 'hairDye_sku_guid',
  'lipstick_item_guid', 'blush_item_guid', 'eyebrows_item_guid', 'eyecolor_item_guid',
  'eyelashes_item_guid', 'eyeliner_item_guid', 'foundation_item_guid', 'wig_item_guid',
  'eyewear_pattern_guid', 'headband_pattern_guid', 'necklace_pattern_guid', 'earrings_pattern_guid',
  'fakeeyelashes_palette_guid', 'haircolor_item_guid', 'hairDye_item_guid')"""

_KEPT = """kept AS (
  SELECT * FROM app_events
  WHERE f_timestamp_day IS NOT NULL AND date_diff('day', f_timestamp_day, received_date) BETWEEN 0 AND 30
)"""

_TOKENS = """entries AS (
  SELECT e_key, f_timestamp_day AS date, f_country AS country, f_os AS os, received_date,
         unnest(map_entries(e_segment_map)) AS kv
  FROM kept
),
tokens AS (
  SELECT e_key, date, country, os, kv.key AS feature, received_date,
         unnest(list_distinct(CASE WHEN regexp_matches(kv.value, '^\\^+$') THEN []::VARCHAR[]
                                   ELSE string_split(regexp_replace(kv.value, '\\^+$', ''), '^') END)) AS value
  FROM entries
  WHERE kv.key IN """ + _PRODUCT_KEYS_SQL + """ AND kv.value IS NOT NULL
)"""

_PARTIALS_FROM_EVENTS = """partials AS (
  SELECT e_key, date, country, os, feature, value, received_date, count(*)::BIGINT AS count
  FROM tokens GROUP BY e_key, date, country, os, feature, value, received_date
)"""

PARTIAL_COUNTS_SQL = ("WITH " + _KEPT + ",\n" + _TOKENS + ",\n" + _PARTIALS_FROM_EVENTS
                      + "\nSELECT * FROM partials")

MERGE_PARTIALS_SQL = """
SELECT date, e_key, country, os, feature, value, sum(count)::BIGINT AS count
FROM feature_partials GROUP BY date, e_key, country, os, feature, value
"""


def _funnel(source: str, null_safe: bool = False) -> str:
    eq = "IS NOT DISTINCT FROM" if null_safe else "="
    on = lambda a, b: " AND ".join(f"{a}.{c} {eq} {b}.{c}" for c in ("date", "country", "os", "feature", "value"))
    return f"""merged AS (
  SELECT date, e_key, country, os, feature, value, sum(count) AS c FROM {source}
  GROUP BY date, e_key, country, os, feature, value
),
t AS (SELECT * FROM merged WHERE e_key = 'YMK_Tryout'),
c AS (SELECT * FROM merged WHERE e_key = 'YMK_Capture'),
s AS (SELECT * FROM merged WHERE e_key = 'YMK_Save'),
funnel AS (
  SELECT t.date, t.country, t.os, t.feature, t.value,
         t.c::BIGINT AS tryout_count, c.c::BIGINT AS capture_count, s.c::BIGINT AS save_count
  FROM t JOIN c ON {on('t', 'c')} JOIN s ON {on('t', 's')}
)"""


_FUNNEL_ZERO_FILL = """merged AS (
  SELECT date, e_key, country, os, feature, value, sum(count) AS c FROM windowed
  GROUP BY date, e_key, country, os, feature, value
),
funnel AS (
  SELECT date, country, os, feature, value,
         coalesce(sum(CASE WHEN e_key = 'YMK_Tryout' THEN c END), 0)::BIGINT AS tryout_count,
         coalesce(sum(CASE WHEN e_key = 'YMK_Capture' THEN c END), 0)::BIGINT AS capture_count,
         coalesce(sum(CASE WHEN e_key = 'YMK_Save' THEN c END), 0)::BIGINT AS save_count
  FROM merged
  WHERE e_key IN ('YMK_Tryout', 'YMK_Capture', 'YMK_Save') AND country IS NOT NULL AND os IS NOT NULL
  GROUP BY date, country, os, feature, value
)"""

_NORMALIZED = """normalized AS (
  SELECT date, country, os, lower(split_part(feature, '_', 1)) AS feature, upper(value) AS value,
         CASE WHEN split_part(feature, '_', 2) = 'sku' THEN 'sku' ELSE 'item' END AS sku_or_item,
         tryout_count, capture_count, save_count
  FROM funnel
)"""

_CUBE = """cube AS (
  SELECT date,
         CASE WHEN grouping(country) = 1 THEN 'All' ELSE country END AS country,
         CASE WHEN grouping(os) = 1 THEN 'All' ELSE os END AS os,
         CASE WHEN grouping(feature) = 1 THEN 'All' ELSE feature END AS feature,
         CASE WHEN grouping(value) = 1 THEN 'All' ELSE value END AS value,
         sku_or_item,
         (8 * grouping(country) + 4 * grouping(os) + 2 * grouping(feature) + grouping(value))::INTEGER
           AS grouping_id,
         sum(tryout_count)::BIGINT AS tryout_count, sum(capture_count)::BIGINT AS capture_count,
         sum(save_count)::BIGINT AS save_count
  FROM normalized
  GROUP BY date, sku_or_item, CUBE (country, os, feature, value)
)"""

_CONSOLIDATED = """
SELECT date, country, os, feature, value, sku_or_item,
       sum(tryout_count)::BIGINT AS tryout_count, sum(capture_count)::BIGINT AS capture_count,
       sum(save_count)::BIGINT AS save_count
FROM cube GROUP BY date, country, os, feature, value, sku_or_item
"""

_WINDOWED_PARTIALS = """windowed AS (
  SELECT * FROM feature_partials
  WHERE date BETWEEN DATE '2024-01-31' AND DATE '2024-03-07'
    AND received_date BETWEEN DATE '2024-01-31' AND DATE '2024-04-06'
)"""

_WINDOWED_FROM_EVENTS = """windowed AS (
  SELECT * FROM partials
  WHERE date BETWEEN DATE '2024-01-31' AND DATE '2024-03-07'
    AND received_date BETWEEN DATE '2024-01-31' AND DATE '2024-04-06'
)"""

FUNNEL_SQL = "WITH " + _funnel("feature_partials") + "\nSELECT * FROM funnel"

NORMALIZE_PRODUCTS_SQL = "WITH " + _funnel("feature_partials") + ",\n" + _NORMALIZED + "\nSELECT * FROM normalized"

CUBE_WITH_ALL_SQL = ("WITH " + _funnel("feature_partials") + ",\n" + _NORMALIZED + ",\n" + _CUBE
                     + "\nSELECT * FROM cube")

CONSOLIDATE_SQL = "WITH " + _funnel("feature_partials") + ",\n" + _NORMALIZED + ",\n" + _CUBE + _CONSOLIDATED

FEATURE_REPORT_SQL = ("WITH " + _WINDOWED_PARTIALS + ",\n" + _funnel("windowed") + ",\n" + _NORMALIZED + ",\n"
                      + _CUBE + _CONSOLIDATED)

FEATURE_REPORT_FROM_EVENTS_SQL = ("WITH " + _KEPT + ",\n" + _TOKENS + ",\n" + _PARTIALS_FROM_EVENTS + ",\n"
                                  + _WINDOWED_FROM_EVENTS + ",\n" + _funnel("windowed") + ",\n" + _NORMALIZED
                                  + ",\n" + _CUBE + _CONSOLIDATED)

FUNNEL_ZERO_FILL_SQL = ("WITH " + _WINDOWED_PARTIALS + ",\n" + _FUNNEL_ZERO_FILL + ",\n" + _NORMALIZED + ",\n"
                        + _CUBE + _CONSOLIDATED)

FUNNEL_KEEP_NULL_KEYS_SQL = ("WITH " + _WINDOWED_PARTIALS + ",\n" + _funnel("windowed", null_safe=True) + ",\n"
                             + _NORMALIZED + ",\n" + _CUBE + _CONSOLIDATED)

FEATURE_NAME_SQL = """
SELECT DISTINCT feature, lower(split_part(feature, '_', 1)) AS feature_name FROM feature_partials
"""

PRODUCT_ID_SQL = "SELECT DISTINCT value, upper(value) AS product_id FROM feature_partials"

SKU_OR_ITEM_SQL = """
SELECT DISTINCT feature, CASE WHEN split_part(feature, '_', 2) = 'sku' THEN 'sku' ELSE 'item' END AS sku_or_item
FROM feature_partials
"""


# --- user report --------------------------------------------------------------------------------

def _user_report(presence: str, daily_active: str = "distinct_pairs", daily_new_from: str = "p",
                 weekly_from: str = "p", weekly_new_from: str = "wp", join: str = "JOIN") -> str:
    """User-report SQL over a windowed presence relation ``p`` (and ``pw`` for weekly rows)."""
    daily_active_sql = ("SELECT date, count(*) AS a FROM p GROUP BY date" if daily_active == "distinct_pairs"
                        else "SELECT date, count(*) AS a FROM (SELECT DISTINCT date, f_device_id FROM p) GROUP BY date")
    new_count = "coalesce(n.n, 0)" if join.startswith("LEFT") else "n.n"
    return f"""WITH {presence},
da AS ({daily_active_sql}),
df AS (SELECT f_device_id, min(date) AS d FROM {daily_new_from} GROUP BY f_device_id),
dn AS (SELECT d AS date, count(*) AS n FROM df GROUP BY d),
wp AS (SELECT DISTINCT date_trunc('week', date)::DATE AS date, f_device_id FROM {weekly_from}),
wa AS (SELECT date, count(*) AS a FROM wp GROUP BY date),
wf AS (SELECT f_device_id, min(date_trunc('week', date)::DATE) AS d FROM {weekly_new_from} GROUP BY f_device_id),
wn AS (SELECT d AS date, count(*) AS n FROM wf GROUP BY d)
SELECT a.date, 'daily' AS duration, a.a::BIGINT AS active_users_count, ({new_count})::BIGINT AS new_users_count
FROM da a {join} dn n ON a.date = n.date
UNION ALL
SELECT a.date, 'weekly' AS duration, a.a::BIGINT, ({new_count})::BIGINT FROM wa a {join} wn n ON a.date = n.date
ORDER BY date, duration
"""


_WINDOW_PRESENCE = """p AS (
  SELECT DISTINCT date, f_device_id, received_date FROM device_presence
  WHERE date BETWEEN DATE '2024-01-31' AND DATE '2024-03-07'
    AND received_date BETWEEN DATE '2024-01-31' AND DATE '2024-04-06'
)"""

_WHOLE_WEEK_PRESENCE = """pw AS (
  SELECT DISTINCT date, f_device_id, received_date FROM device_presence
  WHERE date BETWEEN DATE '2024-01-29' AND DATE '2024-03-10'
    AND received_date BETWEEN DATE '2024-01-29' AND DATE '2024-04-09'
)"""

USER_REPORT_SQL = _user_report(_WINDOW_PRESENCE)

USER_REPORT_FROM_EVENTS_SQL = _user_report("""presence AS (
  SELECT DISTINCT f_timestamp_day AS date, f_device_id, received_date FROM app_events
  WHERE f_timestamp_day IS NOT NULL AND date_diff('day', f_timestamp_day, received_date) BETWEEN 0 AND 30
),
p AS (
  SELECT * FROM presence
  WHERE date BETWEEN DATE '2024-01-31' AND DATE '2024-03-07'
    AND received_date BETWEEN DATE '2024-01-31' AND DATE '2024-04-06'
)""")

USER_REPORT_DISTINCT_DEVICES_SQL = _user_report(_WINDOW_PRESENCE, daily_active="distinct_devices")

USER_REPORT_KEEP_EMPTY_SQL = _user_report(_WINDOW_PRESENCE, join="LEFT JOIN")

USER_REPORT_FULL_HISTORY_SQL = _user_report(_WINDOW_PRESENCE, daily_new_from="device_presence",
                                            weekly_new_from="device_presence")

USER_REPORT_WHOLE_WEEKS_SQL = _user_report(_WINDOW_PRESENCE + ",\n" + _WHOLE_WEEK_PRESENCE, weekly_from="pw",
                                           weekly_new_from="pw")

USER_REPORT_ALL_OPTIONS_SQL = _user_report(_WINDOW_PRESENCE + ",\n" + _WHOLE_WEEK_PRESENCE,
                                           daily_active="distinct_devices", daily_new_from="device_presence",
                                           weekly_from="pw", weekly_new_from="device_presence", join="LEFT JOIN")

DISTINCT_PRESENCE_SQL = "SELECT DISTINCT date, f_device_id, received_date FROM device_presence"

DAILY_ACTIVE_SQL = """
SELECT date, count(*)::BIGINT AS active_users_count
FROM (SELECT DISTINCT date, f_device_id, received_date FROM device_presence) GROUP BY date
"""

WEEKLY_ACTIVE_SQL = """
SELECT date, count(*)::BIGINT AS active_users_count
FROM (SELECT DISTINCT date_trunc('week', date)::DATE AS date, f_device_id FROM device_presence) GROUP BY date
"""

FIRST_SEEN_SQL = """
SELECT f_device_id, min(date) AS first_date, date_trunc('week', min(date))::DATE AS first_week
FROM device_presence GROUP BY f_device_id
"""

_FIRSTS = "firsts AS (" + FIRST_SEEN_SQL.strip() + ")"

NEW_USERS_SQL = "WITH " + _FIRSTS + """
SELECT first_date AS date, 'daily' AS duration, count(*)::BIGINT AS new_users_count FROM firsts GROUP BY first_date
UNION ALL
SELECT first_week, 'weekly', count(*)::BIGINT FROM firsts GROUP BY first_week
"""

JOIN_ACTIVE_NEW_SQL = "WITH " + _FIRSTS + """,
da AS (""" + DAILY_ACTIVE_SQL.strip() + """),
wa AS (""" + WEEKLY_ACTIVE_SQL.strip() + """),
dn AS (SELECT first_date AS date, count(*) AS n FROM firsts GROUP BY first_date),
wn AS (SELECT first_week AS date, count(*) AS n FROM firsts GROUP BY first_week)
SELECT da.date, 'daily' AS duration, da.active_users_count, dn.n::BIGINT AS new_users_count
FROM da JOIN dn ON da.date = dn.date
UNION ALL
SELECT wa.date, 'weekly', wa.active_users_count, wn.n::BIGINT FROM wa JOIN wn ON wa.date = wn.date
"""

STACK_GRAINS_SQL = ("SELECT date, 'daily' AS duration, active_users_count FROM (" + DAILY_ACTIVE_SQL + ")\n"
                    "UNION ALL\nSELECT date, 'weekly', active_users_count FROM (" + WEEKLY_ACTIVE_SQL + ")")

RETENTION_SQL = """
WITH days AS (SELECT DISTINCT f_device_id, date FROM device_presence),
firsts AS (SELECT f_device_id, min(date) AS first_date FROM days GROUP BY f_device_id),
per_device AS (
  SELECT f.f_device_id, f.first_date,
         max(CASE WHEN date_diff('day', f.first_date, d.date) BETWEEN 1 AND 7 THEN 1 ELSE 0 END) AS r7,
         max(CASE WHEN date_diff('day', f.first_date, d.date) BETWEEN 1 AND 30 THEN 1 ELSE 0 END) AS r30
  FROM firsts f JOIN days d ON f.f_device_id IS NOT DISTINCT FROM d.f_device_id
  GROUP BY f.f_device_id, f.first_date
)
SELECT first_date AS date, count(*)::BIGINT AS new_users_count, sum(r7)::BIGINT AS retained_7d,
       sum(r30)::BIGINT AS retained_30d
FROM per_device GROUP BY first_date
"""

ORDER_REPORT_SQL = "SELECT * FROM active_users ORDER BY date, duration"


# --- raw-event operators ------------------------------------------------------------------------

PROJECT_EVENTS_SQL = """
SELECT e_key, f_timestamp_day AS date, e_segment_map, f_country AS country, f_os AS os, f_device_id, received_date
FROM app_events
"""

DROP_LATE_SQL = PROJECT_EVENTS_SQL + """
WHERE f_timestamp_day IS NOT NULL AND date_diff('day', f_timestamp_day, received_date) BETWEEN 0 AND 30
"""

AFFECTED_WINDOW_SQL = "WITH " + _WINDOWED_PARTIALS + "\nSELECT * FROM windowed"

KEEP_KEYS_SQL = """
SELECT event_id, received_date,
       CASE WHEN e_segment_map IS NULL THEN NULL
            ELSE map_from_entries(list_filter(map_entries(e_segment_map), lambda kv: kv.key IN """ + _PRODUCT_KEYS_SQL + """))
       END AS product_map
FROM app_events
"""

SELECT_STAGE_SQL = """
SELECT date, country, os, feature, value, received_date, count AS capture_count
FROM feature_partials WHERE e_key = 'YMK_Capture'
"""

EXPLODE_PROPERTIES_SQL = """
SELECT event_id, received_date, kv.key AS key, kv.value AS value
FROM (SELECT event_id, received_date, unnest(map_entries(e_segment_map)) AS kv FROM app_events)
"""

EXPLODE_DISTINCT_TOKENS_SQL = """
WITH entries AS (
  SELECT event_id, received_date, unnest(map_entries(e_segment_map)) AS kv FROM app_events
)
SELECT event_id, received_date, kv.key AS key,
       unnest(list_distinct(CASE WHEN regexp_matches(kv.value, '^\\^+$') THEN []::VARCHAR[]
                                 ELSE string_split(regexp_replace(kv.value, '\\^+$', ''), '^') END)) AS token
FROM entries
WHERE kv.key IN """ + _PRODUCT_KEYS_SQL + """ AND kv.value IS NOT NULL
"""

ARRIVAL_LAG_SQL = """
SELECT event_id, received_date, f_timestamp_day, date_diff('day', f_timestamp_day, received_date)::INTEGER AS lag_days
FROM app_events
"""

WEEK_START_SQL = """
SELECT DISTINCT f_timestamp_day AS day, date_trunc('week', f_timestamp_day)::DATE AS week_start
FROM app_events WHERE f_timestamp_day IS NOT NULL
"""

SCAN_ARRIVALS_SQL = """
SELECT * FROM app_events WHERE received_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-07'
"""

SCAN_PARTITIONED_SQL = "SELECT * FROM feature_partials"

ARRIVAL_LAG_PROFILE_SQL = """
SELECT received_date, date_diff('day', f_timestamp_day, received_date)::INTEGER AS lag_days, count(*)::BIGINT AS events
FROM app_events GROUP BY ALL
"""

ARRIVAL_DAY_QUALITY_SQL = """
WITH lagged AS (
  SELECT *, date_diff('day', f_timestamp_day, received_date) AS lag,
         CASE WHEN e_segment_map IS NULL THEN 0 ELSE
           len(list_filter(map_entries(e_segment_map), lambda kv: kv.key IN """ + _PRODUCT_KEYS_SQL + """ AND kv.value IS NULL))
         END AS null_values
  FROM app_events
)
SELECT received_date,
       count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE lag BETWEEN 0 AND 30)::BIGINT AS kept_rows,
       count(*) FILTER (WHERE lag < 0)::BIGINT AS future_rows,
       count(*) FILTER (WHERE lag > 30)::BIGINT AS too_late_rows,
       count(*) FILTER (WHERE f_timestamp_day IS NULL)::BIGINT AS undated_rows,
       count(*) FILTER (WHERE e_segment_map IS NULL)::BIGINT AS null_map_rows,
       sum(null_values)::BIGINT AS null_value_entries,
       (count(*) - count(DISTINCT event_id))::BIGINT AS repeated_rows
FROM lagged GROUP BY received_date
"""


# --- product catalog ----------------------------------------------------------------------------

BRAND_FUNNEL_SQL = "WITH " + _funnel("feature_partials") + """
SELECT f.date, c.brand_name, sum(f.tryout_count)::BIGINT AS tryout_count,
       sum(f.capture_count)::BIGINT AS capture_count, sum(f.save_count)::BIGINT AS save_count
FROM funnel f JOIN product_catalog c ON lower(f.value) = c.product_guid
GROUP BY f.date, c.brand_name
"""

UNKNOWN_PRODUCTS_SQL = """
SELECT lower(value) AS product_guid, sum(count)::BIGINT AS mentions FROM feature_partials
WHERE lower(value) NOT IN (SELECT product_guid FROM product_catalog)
GROUP BY lower(value)
"""

RETIRED_PRODUCT_MENTIONS_SQL = """
SELECT c.product_guid, c.brand_name, c.retired_on, sum(p.count)::BIGINT AS mentions,
       min(p.date) AS first_date, max(p.date) AS last_date
FROM feature_partials p JOIN product_catalog c ON lower(p.value) = c.product_guid
WHERE c.retired_on IS NOT NULL AND p.date > c.retired_on
GROUP BY c.product_guid, c.brand_name, c.retired_on
"""

TOP_TRIED_PRODUCTS_SQL = "WITH t AS (SELECT date, NULL AS country, NULL AS os, feature, value, count AS tryout_count, " \
    "0 AS capture_count, 0 AS save_count FROM feature_partials WHERE e_key = 'YMK_Tryout'),\nfunnel AS (SELECT * FROM t),\n" \
    + _NORMALIZED + """,
totals AS (
  SELECT date, feature, value, sku_or_item, sum(tryout_count)::BIGINT AS tryout_count
  FROM normalized GROUP BY date, feature, value, sku_or_item
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY tryout_count DESC, feature, value, sku_or_item) AS rank
  FROM totals
)
SELECT date, rank::INTEGER AS rank, feature, value, sku_or_item, tryout_count FROM ranked WHERE rank <= 10
"""


FUNNEL_BY_APP_VERSION_SQL = "WITH " + _KEPT + """,
entries AS (
  SELECT e_key, f_timestamp_day AS date, f_app_version, unnest(map_entries(e_segment_map)) AS kv FROM kept
),
tokens AS (
  SELECT e_key, date, f_app_version,
         unnest(list_distinct(CASE WHEN regexp_matches(kv.value, '^\\^+$') THEN []::VARCHAR[]
                                   ELSE string_split(regexp_replace(kv.value, '\\^+$', ''), '^') END)) AS value
  FROM entries
  WHERE kv.key IN """ + _PRODUCT_KEYS_SQL + """ AND kv.value IS NOT NULL
)
SELECT date, f_app_version,
       count(*) FILTER (WHERE e_key = 'YMK_Tryout')::BIGINT AS tryout_count,
       count(*) FILTER (WHERE e_key = 'YMK_Capture')::BIGINT AS capture_count,
       count(*) FILTER (WHERE e_key = 'YMK_Save')::BIGINT AS save_count
FROM tokens WHERE e_key IN ('YMK_Tryout', 'YMK_Capture', 'YMK_Save')
GROUP BY date, f_app_version
"""

USER_REPORT_BY_MARKET_SQL = "WITH " + _KEPT + """,
firsts AS (SELECT f_device_id, min(f_timestamp_day) AS first FROM kept GROUP BY f_device_id),
periods AS (
  SELECT f_timestamp_day AS date, 'daily' AS duration, f_country, f_os, f_device_id FROM kept
  UNION ALL
  SELECT date_trunc('week', f_timestamp_day)::DATE, 'weekly', f_country, f_os, f_device_id FROM kept
),
cells AS (
  SELECT date, duration, f_country AS country, f_os AS os, f_device_id FROM periods
  UNION SELECT date, duration, 'All', f_os, f_device_id FROM periods
  UNION SELECT date, duration, f_country, 'All', f_device_id FROM periods
  UNION SELECT date, duration, 'All', 'All', f_device_id FROM periods
)
SELECT date, duration, country, os, count(*) AS active_users_count,
       count(*) FILTER (date = CASE duration WHEN 'daily' THEN first ELSE date_trunc('week', first)::DATE END)
         AS new_users_count
FROM cells JOIN firsts ON cells.f_device_id IS NOT DISTINCT FROM firsts.f_device_id
GROUP BY date, duration, country, os
"""

ROLLING_ACTIVE_DEVICES_SQL = """
WITH seen AS (SELECT DISTINCT date, coalesce('id ' || f_device_id, 'none') AS device FROM device_presence),
days AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM seen)
SELECT days.date, count(DISTINCT device) FILTER (seen.date = days.date) AS active_1d,
       count(DISTINCT device) FILTER (seen.date > days.date - 7) AS active_7d, count(DISTINCT device) AS active_30d
FROM days LEFT JOIN seen ON seen.date BETWEEN days.date - 29 AND days.date
GROUP BY days.date
"""

DEVICE_FUNNEL_IN_ORDER_SQL = """
WITH entries AS (
  SELECT f_timestamp_day AS date, f_device_id AS device, e_key, f_timestamp AS ts, unnest(map_entries(e_segment_map)) AS kv
  FROM app_events
  WHERE date_diff('day', f_timestamp_day, received_date) BETWEEN 0 AND 30 AND f_device_id IS NOT NULL AND f_timestamp IS NOT NULL
),
tokens AS (
  SELECT date, device, e_key, ts, lower(split_part(kv.key, '_', 1)) AS feature,
         CASE WHEN split_part(kv.key, '_', 2) = 'sku' THEN 'sku' ELSE 'item' END AS sku_or_item,
         upper(unnest(CASE WHEN regexp_matches(kv.value, '^\\^+$') THEN []::VARCHAR[]
                           ELSE string_split(regexp_replace(kv.value, '\\^+$', ''), '^') END)) AS value
  FROM entries WHERE kv.key IN """ + _PRODUCT_KEYS_SQL + """ AND kv.value IS NOT NULL
),
tried AS (
  SELECT date, feature, value, sku_or_item, device, min(ts) AS ts FROM tokens WHERE e_key = 'YMK_Tryout' GROUP BY ALL
),
captured AS (
  SELECT t.date, t.feature, t.value, t.sku_or_item, t.device, min(c.ts) AS ts
  FROM tried t JOIN tokens c USING (date, feature, value, sku_or_item, device)
  WHERE c.e_key = 'YMK_Capture' AND c.ts >= t.ts GROUP BY ALL
),
saved AS (
  SELECT DISTINCT c.date, c.feature, c.value, c.sku_or_item, c.device
  FROM captured c JOIN tokens s USING (date, feature, value, sku_or_item, device)
  WHERE s.e_key = 'YMK_Save' AND s.ts >= c.ts
)
SELECT tried.date, tried.feature, tried.value, tried.sku_or_item, count(*) AS tryout_devices,
       count(captured.ts) AS capture_devices, count(saved.device) AS save_devices
FROM tried LEFT JOIN captured USING (date, feature, value, sku_or_item, device)
LEFT JOIN saved USING (date, feature, value, sku_or_item, device)
GROUP BY ALL
"""

FUNNEL_CONVERSION_RATES_SQL = """
WITH counts AS (
  SELECT date, lower(split_part(feature, '_', 1)) AS feature, upper(value) AS value,
         CASE WHEN split_part(feature, '_', 2) = 'sku' THEN 'sku' ELSE 'item' END AS sku_or_item,
         coalesce(sum(count) FILTER (e_key = 'YMK_Tryout'), 0)::BIGINT AS tryout_count,
         coalesce(sum(count) FILTER (e_key = 'YMK_Capture'), 0)::BIGINT AS capture_count,
         coalesce(sum(count) FILTER (e_key = 'YMK_Save'), 0)::BIGINT AS save_count
  FROM feature_partials WHERE e_key IN ('YMK_Tryout', 'YMK_Capture', 'YMK_Save') GROUP BY ALL
)
-- Whole numbers round halves exactly: (20000 a + b) // 2b ten-thousandths.
SELECT *, ((20000 * capture_count + tryout_count) // nullif(2 * tryout_count, 0)) / 10000 AS capture_per_tryout,
       ((20000 * save_count + capture_count) // nullif(2 * capture_count, 0)) / 10000 AS save_per_capture
FROM counts
"""

_ONCE = """once AS (
  SELECT * FROM (SELECT * FROM app_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_date) = 1)
  WHERE date_diff('day', f_timestamp_day, received_date) BETWEEN 0 AND 30
)"""

APP_SESSIONS_SQL = "WITH " + _ONCE + """,
steps AS (
  SELECT *, coalesce(f_timestamp - lag(f_timestamp) OVER w > INTERVAL 30 MINUTE, true) AS opens
  FROM once WHERE f_device_id IS NOT NULL AND f_timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY f_device_id ORDER BY f_timestamp, event_id)
),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY f_device_id ORDER BY f_timestamp, event_id) AS nth FROM steps
)
SELECT f_device_id, min(f_timestamp) AS session_start, max(f_timestamp) AS session_end, count(*) AS event_count,
       count(*) FILTER (e_key = 'YMK_Tryout') AS tryout_count, count(*) FILTER (e_key = 'YMK_Capture') AS capture_count,
       count(*) FILTER (e_key = 'YMK_Save') AS save_count
FROM numbered GROUP BY f_device_id, nth
"""

PRODUCTS_TRIED_TOGETHER_SQL = "WITH " + _ONCE + """,
entries AS (SELECT event_id, unnest(map_entries(e_segment_map)) AS kv FROM once WHERE e_key = 'YMK_Tryout'),
tokens AS (
  SELECT event_id, upper(unnest(string_split(kv.value, '^'))) AS id
  FROM entries WHERE kv.key IN """ + _PRODUCT_KEYS_SQL + """
),
looks AS (SELECT DISTINCT event_id, id FROM tokens WHERE id <> ''),
totals AS (SELECT id, count(*) AS looks FROM looks GROUP BY id),
pairs AS (
  SELECT a.id AS product_id, b.id AS partner_id, count(*) AS looks_together
  FROM looks a JOIN looks b ON a.event_id = b.event_id AND a.id <> b.id GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY looks_together DESC, partner_id)::INTEGER AS position FROM pairs
)
SELECT product_id, partner_id, position, looks_together, a.looks AS product_looks, b.looks AS partner_looks
FROM ranked JOIN totals a ON a.id = product_id JOIN totals b ON b.id = partner_id WHERE position <= 10
"""

AUDIT_FEATURE_STORE_SQL = "WITH " + _KEPT + ",\n" + _TOKENS + ",\n" + _PARTIALS_FROM_EVENTS + """,
stored AS (SELECT * EXCLUDE (count), sum(count) AS count FROM feature_partials GROUP BY ALL),
both_sides AS (
  SELECT coalesce(p.received_date, s.received_date) AS received_date, p.count AS expected, s.count AS stored
  FROM partials p FULL JOIN stored s
    ON p.received_date = s.received_date AND p.date = s.date AND p.feature = s.feature AND p.value = s.value
   AND coalesce('=' || p.e_key, '') = coalesce('=' || s.e_key, '')
   AND coalesce('=' || p.country, '') = coalesce('=' || s.country, '')
   AND coalesce('=' || p.os, '') = coalesce('=' || s.os, '')
)
SELECT received_date, count(*) FILTER (expected = stored) AS right_keys, count(*) FILTER (expected <> stored) AS miscounted_keys,
       count(*) FILTER (stored IS NULL) AS missing_keys, count(*) FILTER (expected IS NULL) AS unexpected_keys,
       coalesce(sum(expected), 0)::BIGINT AS expected_mentions, coalesce(sum(stored), 0)::BIGINT AS stored_mentions
FROM both_sides GROUP BY received_date
"""


def _report_received(before: str) -> str:
    windowed = f"""windowed AS (
  SELECT * FROM feature_partials WHERE date BETWEEN DATE '2024-01-31' AND DATE '2024-03-07'
    AND received_date >= DATE '2024-01-31' AND received_date < DATE '{before}'
)"""
    return "WITH " + windowed + ",\n" + _funnel("windowed") + ",\n" + _NORMALIZED + ",\n" + _CUBE + _CONSOLIDATED


FEATURE_REPORT_CHANGES_SQL = f"""
WITH old AS ({_report_received('2024-03-01')}), new AS ({_report_received('2024-03-08')})
SELECT new.date, new.country, new.os, new.feature, new.value, new.sku_or_item,
       old.tryout_count AS old_tryout_count, old.capture_count AS old_capture_count, old.save_count AS old_save_count,
       new.tryout_count AS new_tryout_count, new.capture_count AS new_capture_count, new.save_count AS new_save_count
FROM new LEFT JOIN old USING (date, country, os, feature, value, sku_or_item)
WHERE old.date IS NULL OR (old.tryout_count, old.capture_count, old.save_count)
                       <> (new.tryout_count, new.capture_count, new.save_count)
"""

NOWCAST_ACTIVE_DEVICES_SQL = """
WITH lags AS (
  SELECT date, f_device_id, min(received_date - date) AS lag FROM device_presence
  WHERE received_date - date BETWEEN 0 AND 30 AND received_date <= DATE '2024-03-07' GROUP BY date, f_device_id
),
days AS (SELECT unnest(generate_series(DATE '2024-02-07', DATE '2024-03-07', INTERVAL 1 DAY))::DATE AS date),
known AS (
  SELECT date, (SELECT count(*) FROM lags WHERE lags.date = days.date) AS known_devices,
         (SELECT avg((lag <= DATE '2024-03-07' - days.date)::INTEGER) FROM lags WHERE lags.date <= DATE '2024-02-06') AS completeness
  FROM days
)
SELECT *, known_devices / nullif(completeness, 0) AS expected_devices FROM known
"""
