"""Mix sources to target weights by capped water-filling.

Each source asks for its weight's share of the mix. A source may be repeated
at most ``max_epochs`` times; what a capped source cannot give is shared out
among the others by weight until none exceeds its cap. The targets have a
closed form: with sources sorted by cap / weight, the first k are capped and
the rest share what remains, for the one k at which both statements hold.

A target of 1.6 times a source then means every document once and a seeded
choice of documents a second time, up to 0.6 of the source's words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.llm.rows import ROW, carried

#: Slices of a source's documents in their seeded order. Only the slice in
#: which the target is reached has its documents sorted.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Words between blanks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A key that is never NULL and sorts as the source does, NULL last."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("~"))


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0
) -> DataFrame:
    """Targets of sources given as ``source``, ``source_size``.

    Sources in the order of their names take ``weights`` in turn and share
    ``share`` times the sum of all sizes. A source of size 0 gets target 0.
    There is one row for each source, so the windows run over a small table.
    """
    turn = (F.row_number().over(Window.orderBy("source")) - 1) % len(weights) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    capped = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = weighed.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs))).withColumn(
        "level", (budget - capped) / F.sum("weight").over(after)
    )
    # The level holds from the first source that stays below its cap.
    holds = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))
    return levels.withColumn("found", F.min(holds).over(everything)["level"]).select(
        "source",
        "source_size",
        F.least("cap", F.coalesce(F.col("found") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Returns the input rows as
    a struct with ``size``, ``source_size``, ``target`` and ``epochs`` (0, 1, 2
    and so on; never above ``max_epochs`` where that is whole). NULL and empty
    texts have size 0: they are taken as often as their whole source. Repeated
    rows count as documents of their own. Reruns choose alike. Within a source
    the words taken miss the target by at most half of one document.
    """
    sized = carried(
        docs, source=source_key(F.col("source")), size=word_count(F.col("text")), doc=F.xxhash64("doc_id", "text", F.lit(seed))
    ).withColumn("slice", F.pmod("doc", F.lit(SLICES)))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, share, max_epochs)
    whole = F.coalesce(F.floor(F.col("target") / F.col("source_size")), F.lit(0))
    past = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        slices.withColumn("before", F.coalesce(F.sum("slice_size").over(past), F.lit(0)))
        .join(targets.withColumn("whole", whole), "source")
        .withColumn("left", F.col("target") - F.col("whole") * F.col("source_size") - F.col("before"))
        .drop("before")
    )
    # Only in the slice where the target is reached does the order matter.
    cut = (F.col("left") > 0) & (F.col("left") < F.col("slice_size"))
    in_order = Window.partitionBy("source", "slice", F.when(~cut, F.col("doc"))).orderBy("doc")
    reached = F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    again = F.when(cut, reached - F.col("size") / 2 <= F.col("left")).otherwise(F.col("left") > 0) & (F.col("size") > 0)
    return sized.join(plan, ["source", "slice"]).select(
        ROW, "size", "source_size", "target", (F.col("whole") + again.cast("long")).alias("epochs")
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document, at the standard weights."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return mixed_documents(docs).select(
        f"{ROW}.doc_id", "size", "source_size", "target", (F.col("size") * F.col("epochs")).alias("taken"), "epochs"
    )
