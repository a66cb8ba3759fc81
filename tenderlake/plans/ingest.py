"""Monthly ingest: country list → archives → raw lake, and the full refresh.

Every step is a Spark job. Download and expansion statuses are written as
Parquet next to the run's other state, which both records them and cuts the
lineage: a later step never re-runs a download because a status table was
evaluated twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.operators.curate import CURATED_FROM, curate
from tenderlake.plans import reports
from tenderlake.sources.archives import expand_archives, fetch_archives
from tenderlake.sources.lake import read_raw, record_landed
from tenderlake.sources.publish import TableTarget, publish
from tenderlake.sources.snapshot import read_snapshot, snapshot_complete, write_snapshot


def _materialise(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def land(archives: DataFrame, lake: str, status_path: str) -> DataFrame:
    """Land every member of the fetched archives; per-member status rows.

    The members' line and byte counts are also added to the lake's index,
    so listing the lake later does not have to read the files again.
    """
    status = _materialise(expand_archives(archives, lake=lake), status_path)
    record_landed(status, lake)
    return status


def ingest(manifest: DataFrame, downloads: str, lake: str, state: str) -> DataFrame:
    """Fetch each manifest archive and land its members in the lake.

    One row per country: ``country``, ``url``, ``ok`` (the archive was
    fetched and can be read), and the members landed and their lines (NULL when not ok). A
    failed fetch is reported and the run goes on; that country's earlier
    lake files stay as they are.
    """
    fetched = _materialise(fetch_archives(manifest, downloads), f"{state}/fetch_status")
    members = land(fetched.where("ok"), lake, f"{state}/land_status")
    per_archive = members.groupBy("country").agg(
        F.count("path").alias("n_files"),
        F.sum("n_lines").alias("n_lines"),
        F.max(F.col("member").isNull()).alias("unreadable"),
    )
    status = fetched.join(per_archive, "country", "left").withColumn(
        "ok", F.col("ok") & ~F.coalesce("unreadable", F.lit(False))
    ).select(
        "country",
        "url",
        "ok",
        F.when(F.col("ok"), F.coalesce(F.col("n_files"), F.lit(0))).cast("bigint").alias("n_files"),
        F.when(F.col("ok"), F.coalesce(F.col("n_lines"), F.lit(0))).cast("bigint").alias("n_lines"),
    )
    return _materialise(status, f"{state}/ingest_status")


def monthly_refresh(
    spark: SparkSession,
    manifest: DataFrame,
    downloads: str,
    lake: str,
    state: str,
    target: TableTarget,
) -> DataFrame:
    """Land every archive, rebuild the snapshot from the whole lake and
    replace the six published tables.

    ``state`` is this run's folder. When it already holds a committed
    snapshot, the run resumes by publishing from it without fetching again;
    otherwise it starts over. Publishing replaces whole tables, so repeating
    it gives the same tables. Returns rows per published table.
    """
    snapshot = f"{state}/snapshot"
    if not snapshot_complete(spark, snapshot):
        ingest(manifest, downloads, lake, state)
        write_snapshot(curate(read_raw(spark, lake, CURATED_FROM)), snapshot)
    return publish(reports.published_reports(read_snapshot(spark, snapshot)), target)


def ingest_status(spark: SparkSession, state: str) -> DataFrame:
    """The per-country status rows a run kept in its state folder."""
    return spark.read.parquet(f"{state}/ingest_status")
