"""Who meets whom in tenders and with what record, how buyers cut their tenders, and when they will buy again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.functions.parse import cpv_division, parse_date, parse_money, parse_year
from tenderlake.operators.curate import money_sql, timestamp_sql
from tenderlake.operators.relational import greatest_per_key, require
from tenderlake.session import use_utc
from tenderlake.sources.storage import stored
from tenderlake.sources.tables import tender_rows

#: Bidders of one lot that a task pairs with the others.
PAIRED = 500
#: Estimates in euro from which a contract must be published, by supply type.
THRESHOLDS = {"WORKS": 5_000_000, "SUPPLIES": 200_000, "SERVICES": 200_000}
#: The share of a threshold from which a lot counts as just under it.
JUST_UNDER = "0.8"


def rival_bidder_pairs(raw: DataFrame, min_tenders: int = 3) -> DataFrame:
    """Pairs of bidders that meet in at least ``min_tenders`` tenders, and who won.

    Two bidders meet in a lot if they are in different bids. A bidder's first and
    last bid of a lot decide that: they only do not meet if both have one and the same
    bid. Bidders seen in too few tenders are left out before pairs are made, and the
    bidders of a large lot are dealt over several tasks.
    """
    lot = ["tender_id", "lot_row_nr"]
    entries = require(raw, "bidder_id", "bid_row_nr").groupBy(*lot, "bidder_id").agg(
        F.min("bid_row_nr").alias("first"), F.max("bid_row_nr").alias("last"),
        F.coalesce(F.max(F.col("bid_isWinning") == "yes"), F.lit(False)).alias("won"),
    )
    regular = entries.select("bidder_id", "tender_id").distinct().groupBy("bidder_id").count().where(F.col("count") >= min_tenders)
    entries = entries.join(regular.select("bidder_id"), "bidder_id", "left_semi")
    entries = entries.withColumn("parts", F.ceil(F.count("*").over(Window.partitionBy(*lot)) / PAIRED))
    one = entries.withColumn("part", F.pmod(F.xxhash64("bidder_id"), F.col("parts")))
    two = entries.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    a, b = one.alias("a"), two.alias("b")
    same_lot = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in (*lot, "part")]
    one_bid = (F.col("a.first") == F.col("a.last")) & (F.col("b.first") == F.col("b.last")) & (F.col("a.first") == F.col("b.first"))
    met = a.join(b, [*same_lot, F.col("a.bidder_id") < F.col("b.bidder_id"), ~one_bid]).select(
        "a.tender_id", F.col("a.bidder_id").alias("bidder_a"), F.col("b.bidder_id").alias("bidder_b"),
        F.col("a.won").alias("won_a"), F.col("b.won").alias("won_b"),
    )
    counts = {"n_lots": F.lit(1), "n_won_a": F.when(F.col("won_a"), 1), "n_won_b": F.when(F.col("won_b"), 1),
              "n_won_neither": F.when(~F.col("won_a") & ~F.col("won_b"), 1)}
    per_tender = met.groupBy("bidder_a", "bidder_b", "tender_id").agg(*[F.count(v).alias(k) for k, v in counts.items()])
    return per_tender.groupBy("bidder_a", "bidder_b").agg(
        F.count("*").alias("n_tenders"), *[F.sum(c).alias(c) for c in counts]
    ).where(F.col("n_tenders") >= min_tenders)


def expected_retenders(raw: DataFrame, min_dates: int = 3) -> DataFrame:
    """When each buyer is likely to award a contract of a product division again: the
    median gap between its award dates, after the latest one. Several awards on a day
    count once; buyers with fewer than ``min_dates`` dates in a division are left out."""
    use_utc(raw.sparkSession)
    tenders = greatest_per_key(
        raw.select("tender_id", "buyer_id", F.col("tender_mainCpv").alias("cpv"), parse_date("tender_awardDecisionDate").alias("date")),
        ["tender_id"], ["buyer_id", "cpv", "date"],
    )
    dates = require(tenders.select("buyer_id", cpv_division("cpv").alias("division"), "date"), "buyer_id", "division", "date").distinct()
    before = F.lag("date").over(Window.partitionBy("buyer_id", "division").orderBy("date"))
    return (
        dates.withColumn("gap", F.date_diff("date", before))
        .groupBy("buyer_id", "division")
        .agg(F.count("*").alias("n_dates"), F.max("date").alias("last_date"), F.median("gap").alias("median_gap"))
        .where(F.col("n_dates") >= min_dates)
        .withColumn("expected_date", F.date_add("last_date", F.floor(F.col("median_gap") + 0.5).cast("int")))
    )


def bidder_track_record(raw: DataFrame) -> DataFrame:
    """Each bidder in each lot with what it had bid and won before the day of the award.

    One row per tender, lot and bidder; rows without a bidder or award date are left out,
    and bids of the same day do not count for each other. Histories are added up over the
    totals of each day, so a bidder with very many bids makes no larger a window than its
    number of days.
    """
    use_utc(raw.sparkSession)
    tenders = greatest_per_key(
        raw.select("tender_id", "buyer_id", parse_date("tender_awardDecisionDate").alias("award_date")), ["tender_id"], ["buyer_id", "award_date"]
    )
    entries = require(raw, "bidder_id").groupBy("tender_id", "lot_row_nr", "bidder_id").agg(
        F.coalesce(F.max(F.col("bid_isWinning") == "yes"), F.lit(False)).cast("long").alias("won")
    ).join(require(tenders, "award_date"), "tender_id")
    entries = stored(entries, "bidder-entries")
    days = entries.groupBy("bidder_id", "buyer_id", "award_date").agg(F.count("*").alias("bids"), F.sum("won").alias("wins"))
    before = lambda *keys: Window.partitionBy(*keys).orderBy("award_date").rowsBetween(Window.unboundedPreceding, -1)
    overall = days.groupBy("bidder_id", "award_date").agg(F.sum("bids").alias("bids"), F.sum("wins").alias("wins")).select(
        "bidder_id", "award_date",
        F.sum("bids").over(before("bidder_id")).alias("n_bids"), F.sum("wins").over(before("bidder_id")).alias("n_wins"),
        F.max(F.when(F.col("wins") > 0, F.col("award_date"))).over(before("bidder_id")).alias("last_win"),
    )
    same_buyer = require(days, "buyer_id").select(
        "bidder_id", "buyer_id", "award_date", F.sum("wins").over(before("bidder_id", "buyer_id")).alias("n_wins_buyer")
    )
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return entries.join(overall, ["bidder_id", "award_date"]).join(same_buyer, ["bidder_id", "buyer_id", "award_date"], "left").select(
        "tender_id", "lot_row_nr", "bidder_id", "award_date", count("n_bids"), count("n_wins"), count("n_wins_buyer"),
        F.date_diff("award_date", "last_win").alias("days_since_win"),
    )


def lot_split_avoidance(raw: DataFrame) -> DataFrame:
    """Tenders per buyer and year whose lots all stay under a publication threshold, the largest
    just so, though together they reach it.

    Only tenders with a buyer, a year, a known supply type and at least two lots with an
    estimate are counted. ``split_amount`` totals the estimates of those that look split.
    """
    use_utc(raw.sparkSession)
    about = ["buyer_id", "tender_year", "supply_type"]
    lots = greatest_per_key(
        raw.select(
            "tender_id", "lot_row_nr", "buyer_id", parse_year("tender_year").alias("tender_year"),
            F.col("tender_supplyType").alias("supply_type"), parse_money("lot_estimatedPrice_EUR").alias("estimate"),
        ),
        ["tender_id", "lot_row_nr"], [*about, "estimate"],
    )
    tenders = lots.groupBy("tender_id").agg(
        *[F.max(c).alias(c) for c in about], F.count("estimate").alias("n_lots"), F.max("estimate").alias("largest"), F.sum("estimate").alias("amount")
    )
    limits = F.create_map(*[F.lit(v) for pair in THRESHOLDS.items() for v in pair])
    counted = require(tenders.where("n_lots >= 2").withColumn("limit", limits[F.col("supply_type")]), "buyer_id", "tender_year", "limit")
    limit, largest = F.col("limit"), F.col("largest")
    split = (largest < limit) & (largest >= limit * F.lit(JUST_UNDER).cast("decimal(3,2)")) & (F.col("amount") >= limit)
    return counted.groupBy("buyer_id", "tender_year").agg(
        F.count("*").alias("n_tenders"), F.count_if(split).alias("n_split"),
        F.coalesce(F.sum(F.when(split, F.col("amount"))).cast("double"), F.lit(0.0)).alias("split_amount"),
    )


def rival_bidder_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bidders that keep meeting in the same lots, and how they share the wins."""
    return rival_bidder_pairs(tender_rows(spark, folder))


def expected_retenders_job(spark: SparkSession, folder: str) -> DataFrame:
    """The next award to expect from each buyer in each division it buys from regularly."""
    return expected_retenders(tender_rows(spark, folder))


def bidder_track_record_job(spark: SparkSession, folder: str) -> DataFrame:
    """The record of every bidder in every lot before the award."""
    return bidder_track_record(tender_rows(spark, folder))


def lot_split_avoidance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tenders cut into lots just under the publication threshold, per buyer and year."""
    return lot_split_avoidance(tender_rows(spark, folder))


# Expected-result SQL (DuckDB) over `tender_rows`.
RIVAL_BIDDER_PAIRS_SQL = """
WITH r AS (SELECT * FROM tender_rows WHERE bidder_id IS NOT NULL AND bid_row_nr IS NOT NULL),
won AS (SELECT tender_id, lot_row_nr, bidder_id, coalesce(bool_or(bid_isWinning = 'yes'), FALSE) AS won FROM r GROUP BY ALL),
bids AS (SELECT DISTINCT tender_id, lot_row_nr, bidder_id, bid_row_nr FROM r),
met AS (SELECT DISTINCT a.tender_id, a.lot_row_nr, a.bidder_id AS bidder_a, b.bidder_id AS bidder_b
        FROM bids a JOIN bids b ON a.tender_id = b.tender_id AND a.lot_row_nr = b.lot_row_nr
         AND a.bidder_id < b.bidder_id AND a.bid_row_nr <> b.bid_row_nr)
SELECT bidder_a, bidder_b, count(DISTINCT m.tender_id) AS n_tenders, count(*) AS n_lots,
       count(*) FILTER (WHERE a.won) AS n_won_a, count(*) FILTER (WHERE b.won) AS n_won_b,
       count(*) FILTER (WHERE NOT a.won AND NOT b.won) AS n_won_neither
FROM met m
JOIN won a ON a.tender_id = m.tender_id AND a.lot_row_nr = m.lot_row_nr AND a.bidder_id = bidder_a
JOIN won b ON b.tender_id = m.tender_id AND b.lot_row_nr = m.lot_row_nr AND b.bidder_id = bidder_b
GROUP BY bidder_a, bidder_b HAVING count(DISTINCT m.tender_id) >= 3
"""

EXPECTED_RETENDERS_SQL = f"""
WITH t AS (SELECT max(buyer_id) AS buyer_id, max(tender_mainCpv) AS cpv,
                  max(CAST({timestamp_sql('tender_awardDecisionDate')} AS DATE)) AS date
           FROM tender_rows GROUP BY tender_id),
d AS (SELECT DISTINCT buyer_id, substr(cpv, 1, 2) AS division, date FROM t
      WHERE buyer_id IS NOT NULL AND date IS NOT NULL AND regexp_full_match(cpv, '[0-9]{{8}}')),
g AS (SELECT *, date - lag(date) OVER (PARTITION BY buyer_id, division ORDER BY date) AS gap FROM d)
SELECT buyer_id, division, count(*) AS n_dates, max(date) AS last_date, CAST(median(gap) AS DOUBLE) AS median_gap,
       max(date) + CAST(floor(median(gap) + 0.5) AS INTEGER) AS expected_date
FROM g GROUP BY buyer_id, division HAVING count(*) >= 3
"""

BIDDER_TRACK_RECORD_SQL = f"""
WITH t AS (SELECT tender_id, max(buyer_id) AS buyer_id, max(CAST({timestamp_sql('tender_awardDecisionDate')} AS DATE)) AS award_date
           FROM tender_rows GROUP BY tender_id),
e AS (SELECT r.tender_id, lot_row_nr, bidder_id, any_value(t.buyer_id) AS buyer_id, any_value(award_date) AS award_date,
             coalesce(bool_or(bid_isWinning = 'yes'), FALSE) AS won
      FROM tender_rows r JOIN t ON r.tender_id = t.tender_id
      WHERE bidder_id IS NOT NULL AND award_date IS NOT NULL GROUP BY r.tender_id, lot_row_nr, bidder_id)
SELECT e.tender_id, e.lot_row_nr, e.bidder_id, e.award_date, count(p.tender_id) AS n_bids,
       count(*) FILTER (WHERE p.won) AS n_wins, count(*) FILTER (WHERE p.won AND p.buyer_id = e.buyer_id) AS n_wins_buyer,
       CAST(e.award_date - max(p.award_date) FILTER (WHERE p.won) AS INTEGER) AS days_since_win
FROM e LEFT JOIN e p ON p.bidder_id = e.bidder_id AND p.award_date < e.award_date
GROUP BY e.tender_id, e.lot_row_nr, e.bidder_id, e.award_date
"""

LOT_SPLIT_AVOIDANCE_SQL = f"""
WITH t AS (SELECT tender_id, max(buyer_id) AS buyer_id, CAST(max(year({timestamp_sql('tender_year')})) AS INTEGER) AS tender_year,
                  CASE max(tender_supplyType) WHEN 'WORKS' THEN 5000000 WHEN 'SUPPLIES' THEN 200000 WHEN 'SERVICES' THEN 200000 END AS threshold
           FROM tender_rows GROUP BY tender_id),
l AS (SELECT tender_id, lot_row_nr, max({money_sql('lot_estimatedPrice_EUR')}) AS estimate FROM tender_rows GROUP BY tender_id, lot_row_nr),
s AS (SELECT buyer_id, tender_year, sum(estimate) AS amount,
             max(estimate) < threshold AND max(estimate) * 10 >= threshold * 8 AND sum(estimate) >= threshold AS split
      FROM l JOIN t USING (tender_id)
      WHERE estimate IS NOT NULL AND buyer_id IS NOT NULL AND tender_year IS NOT NULL AND threshold IS NOT NULL
      GROUP BY tender_id, buyer_id, tender_year, threshold HAVING count(*) >= 2)
SELECT buyer_id, tender_year, count(*) AS n_tenders, count(*) FILTER (WHERE split) AS n_split,
       CAST(coalesce(sum(amount) FILTER (WHERE split), 0) AS DOUBLE) AS split_amount
FROM s GROUP BY buyer_id, tender_year
"""
