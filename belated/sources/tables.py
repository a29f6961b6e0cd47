"""Declared-schema readers for the tables of one warehouse folder (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from belated import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table inside a warehouse folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table or folder with a declared schema: no inference, and partition folders
    (``key=value``) below ``path`` come back as typed columns, in the schema's order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One named table of a warehouse folder with its declared schema."""
    return read_parquet(spark, table_path(tables_dir, name), schemas.TABLES[name])


def scan_partitioned(spark: SparkSession, path: str, schema: T.StructType = schemas.FEATURE_PARTIALS) -> DataFrame:
    """A stored table (feature store, user store, report) read back with its declared schema.

    Partition columns are recovered from the folder names and typed by the
    schema, so filters on them prune folders.
    """
    return read_parquet(spark, path, schema)


def scan_days(spark: SparkSession, path: str, schema: T.StructType, lo: dt.date, hi: dt.date,
              column: str = "received_date") -> DataFrame:
    """The ``column=YYYY-MM-DD`` partitions of a stored table from ``lo`` to ``hi``, in one scan.

    Only those folders are listed (a glob of the days), so a windowed read costs
    the same however much history the table holds.  Missing days are no error.
    """
    days = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    if not days:
        return spark.createDataFrame([], schema)
    target = f"{path.rstrip('/')}/{column}={{{','.join(d.isoformat() for d in days)}}}"
    try:
        df = spark.read.schema(schema).option("basePath", path).parquet(target)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())
