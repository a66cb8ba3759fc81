"""How buyers do on the indicators that the export publishes for each tender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions.columns import EXPORT_COLUMNS
from tenderlake.functions.parse import parse_money
from tenderlake.sources.lake import parse_members
from tenderlake.sources.storage import stored
from tenderlake.sources.tables import read_table

PREFIX = "tender_indicator_"
INDICATORS = tuple(c for c in EXPORT_COLUMNS if c.startswith(PREFIX))


def buyer_indicator_scorecard(raw: DataFrame) -> DataFrame:
    """Each buyer's mean score on each published indicator, next to that of all buyers.

    ``raw`` holds export records as text. A score counts from 0 to 100. Each tender
    counts once, with the greatest buyer id and scores of its records; tenders without
    an id or a buyer are left out. One row per buyer and indicator with a score:
    ``n_tenders`` that have one, their mean ``score``, and ``score_all``.
    """
    score = lambda c: F.when(parse_money(c).between(0, 100), parse_money(c)).alias(c)
    tenders = raw.select("tender_id", "buyer_id", *[score(c) for c in INDICATORS]).groupBy("tender_id").agg(
        F.max("buyer_id").alias("buyer_id"), *[F.max(c).alias(c) for c in INDICATORS]
    ).where("tender_id IS NOT NULL AND buyer_id IS NOT NULL")
    # Sums and counts per buyer first: only these go on, one row per buyer.
    sums = tenders.groupBy("buyer_id").agg(*[F.struct(F.sum(c).alias("total"), F.count(c).alias("n")).alias(c) for c in INDICATORS])
    entries = F.array(*[F.struct(F.lit(c.removeprefix(PREFIX)).alias("indicator"), f"{c}.total", f"{c}.n") for c in INDICATORS])
    per_buyer = stored(sums.select("buyer_id", F.inline(entries)).where("n > 0"), "indicator-sums")
    overall = per_buyer.groupBy("indicator").agg((F.sum("total").cast("double") / F.sum("n")).alias("score_all"))
    return per_buyer.join(F.broadcast(overall), "indicator").select(
        "buyer_id", "indicator", F.col("n").alias("n_tenders"), (F.col("total").cast("double") / F.col("n")).alias("score"), "score_all"
    )


def buyer_indicator_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard over the records of very large archive members, given as lines."""
    raw = parse_members(read_table(spark, folder, "bulk_lines"), ("tender_id", "buyer_id", *INDICATORS))
    return buyer_indicator_scorecard(raw)
