"""Result comparison helpers: order-insensitive multisets of normalised rows."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = ("app_events", "feature_partials", "device_presence", "event_count", "active_users",
               "product_catalog")


def norm(v):
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v.get("key"), list):
            return tuple(sorted(zip(v["key"], v["value"]), key=repr))
        return tuple(sorted(v.items(), key=repr))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return tuple(sorted(v, key=repr))
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in row) for row in df.collect()]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in row) for row in cur.fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    a, e = collections.Counter(actual), collections.Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert not missing and not extra, f"rows differ: missing {missing}, unexpected {extra} " \
                                      f"({len(actual)} vs {len(expected)} rows)"
