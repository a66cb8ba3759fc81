"""Erase bidders from the raw lake and from all that is made of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlake.plans.refresh import load, transform
from tenderlake.sources.publish import TableTarget
from tenderlake.sources.snapshot import snapshot_complete
from tenderlake.sources.storage import stored

#: What the export says of a bidder.
ABOUT_BIDDER = ("bidder_id", "bidder_name", "bidder_country", "bidder_city")


def _write_files(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(path)


def write_lake(rows: DataFrame, path: str) -> None:
    """Write raw rows, all text, as a lake with a folder for each ``source_file``. Files
    that are there already are replaced, all others stay untouched."""
    # As one text, a row of many short columns takes half the space in the shuffle.
    names = [c for c in rows.columns if c != "source_file"]
    row = F.to_json(F.struct(*[F.col(c).alias(str(i)) for i, c in enumerate(names)]))
    moved = rows.select("source_file", row.alias("row")).hint("rebalance", "source_file")
    fields = F.from_json("row", ", ".join(f"`{i}` string" for i in range(len(names)))).alias("row")
    _write_files(moved.select("source_file", fields).select("source_file", *[F.col(f"row.{i}").alias(c) for i, c in enumerate(names)]), path)


def read_lake(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _who() -> Column:
    """The bidder's id or, without one, its name. Rows with neither differ from all
    bidders and mostly from each other, so that no task gets them all."""
    return F.coalesce(
        F.concat(F.lit("id "), "bidder_id"), F.concat(F.lit("name "), "bidder_name"), F.concat(F.lit("none "), F.xxhash64("tender_id", "lot_row_nr").cast("string"))
    )


def blanked(rows: DataFrame, files: DataFrame, erased: DataFrame) -> DataFrame:
    """The rows of some ``files``, with the bidder's columns NULL where it is ``erased``.

    Rows stay in the tasks that read them, so those of a file stay together and need no
    shuffle to be written. The bidders of one request must therefore fit into memory.
    """
    touched = rows.join(F.broadcast(files.select("source_file")), "source_file", "left_semi")
    marked = touched.withColumn("who", _who()).join(F.broadcast(erased), "who", "left")
    return marked.select(*[F.when(F.col("hit").isNull(), F.col(c)).alias(c) if c in ABOUT_BIDDER else F.col(c) for c in rows.columns])


def erase_from_lake(spark: SparkSession, lake: str, schema: StructType, bidders: DataFrame, state: str) -> DataFrame:
    """Blank all that the lake says of some ``bidders`` (a column ``bidder_id``).

    Rows are hit by their id or, if they have none, by a name that also stands beside one
    of the ids. They stay, with the bidder's columns NULL. Only files with a hit are written.
    ``state`` is a new folder for each request. The names are noted there before anything is
    erased, so that a run that stopped part-way finds them when it is repeated.

    Returns a row for each file: ``n_rows``, ``n_erased``, and ``n_named`` that still name a bidder.
    """
    rows = read_lake(spark, lake, schema)
    if not snapshot_complete(spark, f"{state}/who"):
        known = rows.join(bidders.select("bidder_id").distinct(), "bidder_id", "left_semi")
        names = known.where("bidder_name IS NOT NULL").select(F.lit(None).cast("string").alias("bidder_id"), "bidder_name")
        ids = bidders.where("bidder_id IS NOT NULL").select("bidder_id", F.lit(None).cast("string").alias("bidder_name"))
        who = F.coalesce(F.concat(F.lit("id "), "bidder_id"), F.concat(F.lit("name "), "bidder_name"))
        ids.unionByName(names).select(who.alias("who")).distinct().write.mode("overwrite").parquet(f"{state}/who")
    erased = spark.read.schema("who string").parquet(f"{state}/who").withColumn("hit", F.lit(True))
    marked = rows.select("source_file", *ABOUT_BIDDER[:2], "tender_id", "lot_row_nr").withColumn("who", _who())
    hits = stored(marked.join(erased, "who").groupBy("source_file").agg(F.count("*").alias("n_erased")), "erased-files")
    # Written elsewhere first: files must not change while they are read.
    _write_files(stored(blanked(rows, hits, erased), "erased-rows"), lake)
    return read_lake(spark, lake, schema).groupBy("source_file").agg(F.count("*").alias("n_rows"), F.count("bidder_name").alias("n_named")).join(
        hits, "source_file", "left"
    ).select("source_file", "n_rows", F.coalesce("n_erased", F.lit(0)).alias("n_erased"), "n_named")


def erase_bidders(
    spark: SparkSession, lake: str, schema: StructType, bidders: DataFrame, state: str, snapshot: str, target: TableTarget
) -> DataFrame:
    """Erase ``bidders`` from the lake, then make the curated snapshot and the six reports
    anew from it. Totals by country, year, sector or procedure stay the same, as no row goes.
    Returns what :func:`erase_from_lake` does."""
    files = erase_from_lake(spark, lake, schema, bidders, state)
    transform(read_lake(spark, lake, schema), snapshot)
    load(spark, snapshot, target)
    return files
