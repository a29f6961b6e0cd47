"""Tables that are replaced as a whole, each time as a new version in a folder of its own.

``<table>/version=000000000012/`` holds one version.  The last step of a write puts
the empty file ``_FINISHED`` into it, whatever marks the session's committer makes or
leaves out, and readers take the newest version that has it.  A write that fails or
is stopped at any point therefore leaves the old rows current.  Older versions stay
until whoever runs the tables removes them.

A plain table without a finished version is its own current version, so existing
tables can be read, and replaced, as they are, also after a first write was stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from belated.sources.store import write_partitioned
from belated.sources.tables import path_exists, read_parquet

_PREFIX = "version="
#: Files that mark a finished version: ours, and the one by which Spark marks a finished write.
_MARK, _MARKS = "_FINISHED", ("_FINISHED", "_SUCCESS")


def _hadoop_path(spark: SparkSession, *parts: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(*parts)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in the folder ``path``; none if it doesn't exist or is a file."""
    root, files = _hadoop_path(spark, path)
    if not files.exists(root) or not files.getFileStatus(root).isDirectory():
        return []
    return [status.getPath().getName() for status in files.listStatus(root)]


def _versions(spark: SparkSession, path: str, marked: bool) -> list[int]:
    found = [name for name in _children(spark, path) if name.startswith(_PREFIX)]
    done = [name for name in found
            if not marked or any(path_exists(spark, f"{path.rstrip('/')}/{name}/{mark}") for mark in _MARKS)]
    return sorted(int(name.removeprefix(_PREFIX)) for name in done)


def _folder(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{version:012d}"


def current_path(spark: SparkSession, path: str) -> str:
    """The newest finished version of the table at ``path``, or ``path`` itself if it has none."""
    done = _versions(spark, path, marked=True)
    return _folder(path, done[-1]) if done else path


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of the table's current version; none if nothing was ever written."""
    current = current_path(spark, path)
    if current != path or not _versions(spark, path, marked=False):
        return read_parquet(spark, current, schema) if path_exists(spark, current) else spark.createDataFrame([], schema)
    # Beside an unfinished first version, the plain table is whatever else lies there.
    plain = [f"{path.rstrip('/')}/{name}" for name in _children(spark, path) if name[0] not in "._"
             and not name.startswith(_PREFIX)]
    if not plain:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*plain).select(*schema.fieldNames())


def write_version(df: DataFrame, path: str, by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> None:
    """Writes ``df`` as the table's next version, partitioned by ``by``."""
    spark = df.sparkSession
    every = _versions(spark, path, marked=False)
    target = _folder(path, every[-1] + 1 if every else 1)
    if by:
        write_partitioned(df, target, by, sort_by)
    else:
        # As the rows come: adaptive execution has merged small tasks, and moving whole reports again costs as much as making them.
        df.write.parquet(target)
    mark, files = _hadoop_path(spark, target, _MARK)
    files.create(mark).close()
