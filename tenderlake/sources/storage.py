"""Where jobs keep intermediate files: the cluster's shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tenderlake.session import checkpoint_dir


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When a local session names none (a test, say), a fresh local folder is
    created and set as the checkpoint folder. On a cluster the setting must
    point at storage that every executor can reach; without it this fails.
    """
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise
        local = tempfile.mkdtemp(prefix="tenderlake-")
        spark.sparkContext.setCheckpointDir(local)
        return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of a job under the shared root."""
    return f"{shared_root(spark).rstrip('/')}/tenderlake/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and go on from there, so
    that it is computed once and survives lost executors."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
