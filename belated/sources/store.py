"""Partitioned Parquet stores that jobs append to and replace parts of, idempotently.

A replacement overwrites the partitions that received fresh rows (dynamic
partition overwrite) and empties the in-range partitions that did not, with a
zero-row static ``INSERT OVERWRITE ... PARTITION``.  Spark itself swaps the
files at job commit, so a failed write leaves the old rows, and a rerun after a
stop produces the same store.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T


def _layout(df: DataFrame, by: Sequence[str], sort_by: Sequence[str]) -> DataFrame:
    # Rebalance on the partition columns: one file per partition normally, while
    # adaptive execution splits a hot partition and merges small ones.
    out = df.hint("rebalance", *by)
    return out.sortWithinPartitions(*sort_by) if sort_by else out


def append_partitioned(df: DataFrame, path: str, by: Sequence[str] = ("received_date",),
                       sort_by: Sequence[str] = ("date",)) -> None:
    """Appends rows under ``path``, one folder level per column of ``by``; nothing is removed."""
    _layout(df, by, sort_by).write.mode("append").partitionBy(*by).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] = ("received_date",),
                      sort_by: Sequence[str] = ("date",), mode: str = "errorifexists") -> None:
    """Writes a whole table at ``path`` partitioned by ``by``.

    By default it fails if the table exists; ``mode="overwrite"`` replaces it
    as a whole, for rebuilds.
    """
    _layout(df, by, sort_by).write.mode(mode).partitionBy(*by).parquet(path)


def _sql_literal(value, dtype: T.DataType) -> str:
    if value is None:
        raise ValueError("a null partition value cannot be replaced")
    if isinstance(dtype, T.DateType):
        return f"DATE'{value.isoformat()}'"
    if isinstance(dtype, T.StringType):
        return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def empty_partitions(spark: SparkSession, path: str, schema: T.StructType, by: Sequence[str],
                     partitions: Sequence[tuple]) -> None:
    """Replaces each listed partition of the table at ``path`` by zero rows.

    Uses Spark SQL's static partition overwrite through a transient external
    table over ``path``; the data stays where it is.
    """
    if not partitions:
        return
    name = "belated_store_" + uuid.uuid4().hex
    data_cols = [f for f in schema.fields if f.name not in by]
    part_cols = [schema[c] for c in by]
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in [*data_cols, *part_cols])
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({', '.join(map(_quote, by))}) "
              f"LOCATION '{location}'")
    try:
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {_quote(f.name)}" for f in data_cols)
        for values in partitions:
            spec = ", ".join(f"{_quote(c.name)} = {_sql_literal(v, c.dataType)}" for c, v in zip(part_cols, values))
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_partitions(spark: SparkSession, fresh: DataFrame, path: str, schema: T.StructType,
                       by: Sequence[str], in_range: Column, sort_by: Sequence[str] = (),
                       read_range: Callable[[], DataFrame] | None = None) -> None:
    """Makes the rows of ``path`` that satisfy ``in_range`` (a test on partition columns only)
    exactly ``fresh``: partitions with fresh rows are overwritten, stale in-range ones emptied,
    and every partition outside the range is untouched.

    ``fresh`` is persisted for the duration, so it is computed once although it
    is both written and listed.  ``read_range``, if given, reads just the
    range's partitions (so the whole table is not listed); it is called after
    the write.
    """
    fresh = fresh.where(in_range).select(*schema.fieldNames())
    fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (_layout(fresh, by, sort_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*by).parquet(path))
        existing = (read_range() if read_range is not None else spark.read.schema(schema).parquet(path)).where(in_range)
        stale = existing.select(*by).distinct().join(fresh.select(*by).distinct(), list(by), "left_anti")
        empty_partitions(spark, path, schema, by, [tuple(r) for r in stale.collect()])
    finally:
        fresh.unpersist()


def day_range(lo: dt.date, hi: dt.date) -> list[dt.date]:
    """Every day from ``lo`` to ``hi`` inclusive."""
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
