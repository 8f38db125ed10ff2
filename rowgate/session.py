"""Where jobs keep intermediate and output folders.

Jobs write only below the shared folder the cluster names in
``spark.checkpoint.dir`` (or the context's checkpoint directory), never in a
machine-local temporary folder, so every executor can read what another wrote.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises if none is set."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the storage the session reads from."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder path below the shared folder (not created)."""
    return os.path.join(shared_dir(spark), "rowgate", purpose, uuid.uuid4().hex)
