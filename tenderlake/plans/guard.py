"""Publish reports only from exports that look whole.

A truncated export loses most tenders of a country without any error. So each
run is compared with the last published one before a report table changes.
The tables of a run go to a folder of their own, and a single row in the list
of runs makes them the current ones: readers see all six of them, or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.plans import reports
from tenderlake.sources.publish import TableTarget, publish
from tenderlake.sources.snapshot import snapshot_complete

RUNS = "run int, published boolean, countries array<struct<tender_country:string,n_before:bigint,n_after:bigint,ok:boolean>>"


def _runs(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/runs"
    return spark.read.schema(RUNS).parquet(path) if snapshot_complete(spark, path) else spark.createDataFrame([], RUNS)


def checked_runs(spark: SparkSession, root: str) -> DataFrame:
    """All runs so far, one row for each country found in a run or in the one it was compared with."""
    return _runs(spark, root).select("run", "published", F.inline("countries")).select(
        "run", "tender_country", "n_before", "n_after", "ok", "published"
    )


def current_reports(spark: SparkSession, root: str) -> TableTarget | None:
    """Where the report tables of the last published run are; None before the first."""
    last = _runs(spark, root).where("published").agg(F.max("run")).first()[0]
    return None if last is None else TableTarget(kind="path", root=f"{root}/tables/run-{last}")


def guarded_publish(data: DataFrame, root: str, run: int, allowed_loss: int = 20) -> bool:
    """Publish the six reports of the curated rows ``data`` as ``run`` unless a country lost too much.

    A country passes if it has at least ``100 - allowed_loss`` percent of the different
    tenders that it had in the last published run; NULL is a country. If one fails, the
    current tables stay. Runs are numbered upwards. One that stopped part-way can be
    repeated; one that was decided stays as it is. Returns whether the run is published.
    """
    spark = data.sparkSession
    runs = _runs(spark, root)
    decided = runs.where(F.col("run") == run).first()
    if decided:
        return decided.published
    last = runs.where("published").orderBy(F.desc("run")).limit(1)
    before = last.select(F.inline("countries")).where("n_after > 0").select("tender_country", F.col("n_after").alias("n_before"), F.lit(0).alias("n_after"))
    after = data.groupBy("tender_country").agg(F.lit(0).alias("n_before"), F.count_distinct("tender_id").alias("n_after"))
    countries = before.unionByName(after).groupBy("tender_country").agg(
        F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after")
    ).withColumn("ok", F.col("n_after") * 100 >= F.col("n_before") * (100 - allowed_loss))
    # There are few countries: they make one row, which is written last.
    found = countries.agg(F.collect_list(F.struct(*countries.columns)).alias("countries")).first().countries
    published = all(c.ok for c in found)
    if published:
        publish(reports.published_reports(data), TableTarget(kind="path", root=f"{root}/tables/run-{run}"))
    spark.createDataFrame([(run, published, found)], RUNS).coalesce(1).write.mode("append").parquet(f"{root}/runs")
    return published
