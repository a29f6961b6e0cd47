"""Where jobs keep the tables they write when the caller gives no location.

Scratch tables go under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the context's checkpoint directory), which every
executor can reach.  Only a local-mode session without one gets a temporary
folder of its own; on a cluster a missing setting is an error, since a
machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="belated-checkpoints-"))
        found = spark.sparkContext.getCheckpointDir()
    return str(found).rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of ``job``.

    Hadoop removes it when the session's JVM ends.
    """
    path = f"{shared_dir(spark)}/belated/{job}-{uuid.uuid4().hex[:12]}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path
