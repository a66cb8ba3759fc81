"""Cheap approximate answers for exploring the full export.

Sketches are aggregated partially on every partition and merged after the
shuffle, so memory per group is fixed however many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions.parse import parse_int, parse_year
from tenderlake.operators.curate import curate
from tenderlake.operators.relational import require
from tenderlake.plans.inputs import curated_rows
from tenderlake.session import use_utc
from tenderlake.sources.tables import tender_rows


def approx_distinct_bidders(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct bidder ids per country and year.

    An HLL sketch of ``2^lg_k`` buckets per group (relative standard error
    about 0.8% at the default); below a few thousand ids the sketch keeps
    the hashed ids themselves, so small counts come out exact. Repeated
    rows hash to the same id and cannot change the estimate.
    """
    use_utc(raw.sparkSession)
    rows = require(
        raw.select("tender_country", parse_year("tender_year").alias("tender_year"), "bidder_id"),
        "tender_country", "tender_year", "bidder_id",
    )
    return rows.groupBy("tender_country", "tender_year").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("bidder_id", lg_k))).cast("bigint").alias("n_bidders")
    )


QUANTILES = (0.5, 0.9, 0.99)


def approx_price_quantiles(data: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of final prices per
    procedure type (NULL procedure is a group).

    ``percentile_approx`` returns values taken from the data, with a rank
    error of at most ``n / accuracy``, and never decreasing across the
    requested percentiles.
    """
    prices = require(data, "final_price").select(
        "procedure_type", F.col("final_price").cast("double").alias("price")
    )
    out = prices.groupBy("procedure_type").agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.percentile_approx("price", list(QUANTILES), accuracy).alias("q"),
    )
    return out.select(
        "procedure_type",
        "n_prices",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_top_bidders(data: DataFrame, share: float = 0.01) -> DataFrame:
    """Bidders named on at least ``share`` of all rows with a bidder name.

    Counts are exact: one aggregation by name (partially combined before its
    shuffle) and a threshold from the total row count, a single number.
    """
    named = require(data, "bidder_name").select("bidder_name")
    total = named.count()
    counts = named.groupBy("bidder_name").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col("n_rows") >= F.lit(share * total))


def sample_tenders(data: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Rows of a Bernoulli sample of whole tenders: a tender is in the sample
    when a hash of its id (and the seed) falls below ``fraction``, so all its
    rows are kept together and the choice is repeatable."""
    bucket = F.pmod(F.xxhash64(F.col("tender_id"), F.lit(seed)), F.lit(1_000_000))
    return data.where(bucket < F.lit(int(round(fraction * 1_000_000))))


def sampled_country_spend(
    raw: DataFrame,
    fraction: float = 0.1,
    seed: int = 0,
    z: float = 1.96,
    certain_share: float = 0.01,
    certain_lots: int = 50,
) -> DataFrame:
    """Estimated spend per country from a sample of whole tenders.

    Spend is counted per row as in the published reports, over the curated
    rows of ``raw``. A few tenders dominate: very high prices, and framework
    tenders whose hundreds of lots repeat the price on hundreds of rows. So
    the sample has a take-all stratum, counted with weight 1: rows priced at
    or above the ``1 - certain_share`` quantile, and rows of tenders with at
    least ``certain_lots`` lots. Every other tender is drawn whole with
    probability ``fraction`` (see :func:`sample_tenders`) and weighted
    ``1 / fraction`` (Horvitz-Thompson). With ``y`` a drawn tender's total in
    a country, the variance is ``(1 - fraction) / fraction^2 * sum(y^2)``;
    ``ci_low`` and ``ci_high`` are the normal interval at ``z``.
    """
    rows = require(curate(raw, keep=("tender_lots_count",)), "tender_country")
    price = F.col("final_price").cast("double")
    cutoff = rows.agg(F.percentile_approx(price, 1.0 - certain_share, 10_000)).first()[0]
    many_lots = F.coalesce(parse_int("tender_lots_count") >= F.lit(certain_lots), F.lit(False))
    pricey = F.coalesce(price >= F.lit(cutoff), F.lit(False)) if cutoff is not None else F.lit(False)
    bucket = F.pmod(F.xxhash64(F.col("tender_id"), F.lit(seed)), F.lit(1_000_000))
    drawn = bucket < F.lit(int(round(fraction * 1_000_000)))
    kept = rows.select(
        "tender_country", "tender_id", price.alias("price"),
        (pricey | many_lots).alias("certain"), drawn.alias("drawn"),
    ).where(F.col("certain") | F.col("drawn"))
    per_tender = kept.groupBy("tender_country", "tender_id", "certain").agg(
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("y")
    )
    weight = F.when(F.col("certain"), F.lit(1.0)).otherwise(F.lit(1.0 / fraction))
    sampled_sq = F.when(~F.col("certain"), F.col("y") * F.col("y"))
    est = per_tender.groupBy("tender_country").agg(
        F.count_distinct("tender_id").alias("n_tenders_sampled"),
        F.sum(F.col("y") * weight).alias("amount_estimate"),
        (F.coalesce(F.sum(sampled_sq), F.lit(0.0)) * F.lit((1 - fraction) / fraction**2)).alias("_var"),
    )
    half = F.lit(z) * F.sqrt("_var")
    return est.select(
        "tender_country",
        "n_tenders_sampled",
        "amount_estimate",
        (F.col("amount_estimate") - half).alias("ci_low"),
        (F.col("amount_estimate") + half).alias("ci_high"),
        F.lit(fraction).alias("sample_fraction"),
    )


def approx_distinct_bidders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct bidder ids per country and year. Reads the tables in ``folder``."""
    return approx_distinct_bidders(tender_rows(spark, folder))


def approx_price_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of final prices per procedure type
    (NULL procedure is a group). Reads the tables in ``folder``."""
    return approx_price_quantiles(curated_rows(spark, folder))


def approx_top_bidders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bidders named on at least ``share`` of all rows with a bidder name. Reads the tables
    in ``folder``."""
    return approx_top_bidders(curated_rows(spark, folder))


def sampled_country_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated spend per country from a sample of whole tenders. Reads the tables in
    ``folder``."""
    return sampled_country_spend(tender_rows(spark, folder))
