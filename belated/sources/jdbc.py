"""Publishing reports to a relational database over JDBC.

Spark's JDBC writer commits each partition on its own, so a swap of report
rows is done in two steps: the fresh rows are written (in parallel) to a
staging table, then one transaction on the database deletes the old rows and
copies the staged ones in.  If any step fails the transaction rolls back and
the table keeps exactly its old rows.  The database address, credentials and
driver come from the caller; dates are bound as typed parameters, never
spliced into statement text.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from belated.constants import DAILY, WEEKLY


def append_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str]) -> None:
    """Appends the rows to a database table; nothing is merged or removed."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties))


def _connection(spark: SparkSession, url: str, properties: Mapping[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props), jvm


def swap_rows(spark: SparkSession, fresh: DataFrame, url: str, table: str, delete_where: str,
              params: Sequence[object], properties: Mapping[str, str]) -> None:
    """Replaces the rows of ``table`` matching ``delete_where`` (with ``?`` placeholders bound to
    ``params``) by ``fresh``, in one database transaction."""
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    fresh.write.jdbc(url, staging, mode="errorifexists", properties=dict(properties))
    conn, jvm = _connection(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        delete = conn.prepareStatement(f"DELETE FROM {table} WHERE {delete_where}")
        for i, value in enumerate(params, start=1):
            if isinstance(value, dt.date):
                delete.setDate(i, jvm.java.sql.Date.valueOf(value.isoformat()))
            else:
                delete.setString(i, str(value))
        delete.executeUpdate()
        cols = ", ".join(fresh.columns)
        conn.createStatement().executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        try:
            conn.setAutoCommit(True)
            conn.createStatement().executeUpdate(f"DROP TABLE {staging}")
        finally:
            conn.close()


def publish_feature_report_db(spark: SparkSession, fresh: DataFrame, url: str, table: str, lo: dt.date,
                              hi: dt.date, properties: Mapping[str, str]) -> None:
    """Swaps the feature report rows dated ``lo``..``hi`` in a database table."""
    swap_rows(spark, fresh, url, table, "date BETWEEN ? AND ?", [lo, hi], properties)


def publish_user_report_db(spark: SparkSession, fresh: DataFrame, url: str, table: str, lo: dt.date,
                           hi: dt.date, weekly_lo: dt.date, properties: Mapping[str, str]) -> None:
    """Swaps the daily rows dated ``lo``..``hi`` and weekly rows dated ``weekly_lo``..``hi``."""
    swap_rows(spark, fresh, url, table,
              "(duration = ? AND date BETWEEN ? AND ?) OR (duration = ? AND date BETWEEN ? AND ?)",
              [DAILY, lo, hi, WEEKLY, weekly_lo, hi], properties)
