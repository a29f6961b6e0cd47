"""Column helpers and scratch tables shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from belated.session import new_work_dir
from belated.sources.tables import table_path

#: The characters that separate words: space and U+0009 to U+000D.
SPACES = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a text without any."""
    # Splitting at one plain character is much faster than at a pattern; rarer spaces take the pattern.
    plain = F.flatten(F.transform(F.split(text, "\n"), lambda line: F.split(line, " ")))
    parts = F.when(text.rlike(r"[\x09\x0B-\x0D]"), F.split(text, r"[\x20\x09-\x0D]+")).otherwise(plain)
    return F.filter(parts, lambda word: word != "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


#: Stands for a null id inside Python tasks, where a column with nulls would turn into imprecise floats.
NO_ID = -(1 << 63)


def whole_id(column: str | Column) -> Column:
    """An id as a bigint without nulls, for Python tasks; :func:`real_id` turns it back."""
    return F.coalesce((F.col(column) if isinstance(column, str) else column).cast("bigint"), F.lit(NO_ID))


def real_id(column: str) -> Column:
    return F.nullif(F.col(column), F.lit(NO_ID)).alias(column)


def by_size(batches: Iterator[pd.DataFrame], column: str, most: int) -> Iterator[pd.DataFrame]:
    """``batches`` in parts whose texts in ``column`` have about ``most`` characters or bytes, one row at least."""
    for batch in batches:
        part = (batch[column].str.len().cumsum() // most).to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
        for start, end in zip(starts, starts[1:]):
            yield batch.iloc[start:end]


#: Folders of the scratch tables that exist, oldest first.
_scratch: list[str] = []


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to the shared scratch folder and read back.

    This cuts the lineage: later steps reread the files when executors are lost. The folder is
    removed when the session's JVM ends, or by :func:`stored_alone`.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, job)
    _scratch.append(folder)
    df.write.option("compression", "zstd").parquet(f"{folder}/table")
    return spark.read.schema(df.schema).parquet(f"{folder}/table")


def stored_alone(build: Callable[[], DataFrame], job: str) -> DataFrame:
    """What ``build`` returns, stored; the tables that it stored on the way are removed once the result is written."""
    before = len(_scratch)
    result = stored(build(), job)
    jvm, conf = result.sparkSession._jvm, result.sparkSession._jsc.hadoopConfiguration()
    for folder in _scratch[before:-1]:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(conf).delete(path, True)
    del _scratch[before:-1]
    return result
