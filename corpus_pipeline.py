"""Prepare the documents of a corpus for training, stage by stage.

Each stage takes the documents that the one before it kept, as read back from
Parquet, and the folder with the other tables. ``run`` applies all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.contamination import benchmark_hits
from tenderlake.llm.mixing import mixed_documents
from tenderlake.llm.near_dedup import without_near_duplicates
from tenderlake.llm.rows import ROW, unpacked
from tenderlake.llm.sharding import sharded_documents
from tenderlake.llm.toxicity import learn_toxicity, toxicity_scores
from tenderlake.sources.storage import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier learned from the labels finds more likely clean than toxic."""
    model = learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return unpacked(toxicity_scores(docs, model).where("score < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return unpacked(benchmark_hits(docs, items).where(F.size("hits") == 0))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix of sources takes them, one row each time."""
    taken = mixed_documents(docs).where("epochs > 0")
    return unpacked(taken.select(ROW, F.explode(F.sequence(F.lit(1).cast("long"), "epochs"))))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their ``shard`` and their place in it, ``slot``. Columns
    of these names in the documents are replaced."""
    columns = [F.col(f"{ROW}.`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    return sharded_documents(docs).select(*columns, "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``. Results between stages
    are written to the shared checkpoint folder."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return STAGES[-1][1](spark, docs, folder)
