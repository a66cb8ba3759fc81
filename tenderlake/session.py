"""Spark session settings the library relies on.

On a cluster the session normally comes from the platform; the jobs only
need UTC timestamps and a shared checkpoint folder. :func:`build_session`
is a convenience for local runs and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Interpret export dates in UTC: a bare date is 00:00 UTC and a date's
    calendar day is taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int | None = None,
    app_name: str = "tenderlake",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution, skew handling and UTC time.

    Adaptive query execution sizes shuffle partitions at run time and
    splits skewed join partitions, which matters because one buyer and a
    dozen bidders hold a large share of all rows.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there with ``DataFrame.checkpoint()``;
    the folder must be on storage every executor can reach.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an hdfs:// or s3a:// folder)"
            )
        spark.sparkContext.setCheckpointDir(path)
    return path
