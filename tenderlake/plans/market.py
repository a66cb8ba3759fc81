"""Competition and market-structure analyses of the award data.

Lot- and tender-level measures first reduce rows with a hash aggregate on
the lot or tender key (greatest non-NULL value per column), then group; both
steps combine partially before their shuffles, so the central purchasing
body and the large framework tenders do not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions.parse import cpv_division, parse_int, parse_money, parse_year
from tenderlake.operators.curate import CURATED_ROWS_SQL, int_sql, money_sql, timestamp_sql
from tenderlake.operators.relational import as_double, greatest_per_key, require
from tenderlake.plans.inputs import curated_rows
from tenderlake.session import use_utc
from tenderlake.sources.tables import tender_rows

LOT_KEY = ["tender_id", "lot_row_nr"]


def _share(part: str, whole: str):
    return F.when(F.col(whole) != 0, F.col(part) / F.col(whole))


def single_bid_share(raw: DataFrame) -> DataFrame:
    """Share of lots that received exactly one bid, per country and year."""
    use_utc(raw.sparkSession)
    lots = greatest_per_key(
        raw.select(
            *LOT_KEY,
            parse_int("lot_bidsCount").alias("bids"),
            parse_year("tender_year").alias("tender_year"),
            "tender_country",
        ),
        LOT_KEY,
        ["bids", "tender_year", "tender_country"],
    )
    return (
        require(lots, "bids", "tender_year", "tender_country")
        .groupBy("tender_country", "tender_year")
        .agg(
            F.count(F.lit(1)).alias("n_lots"),
            F.count(F.when(F.col("bids") == 1, 1)).alias("n_single"),
        )
        .withColumn("single_share", F.col("n_single") / F.col("n_lots"))
    )


def bids_per_lot_by_procedure(raw: DataFrame) -> DataFrame:
    """Average number of bids per lot under each procedure type."""
    lots = greatest_per_key(
        raw.select(
            *LOT_KEY,
            parse_int("lot_bidsCount").alias("bids"),
            F.col("tender_procedureType").alias("procedure_type"),
        ),
        LOT_KEY,
        ["bids", "procedure_type"],
    )
    return (
        require(lots, "bids")
        .groupBy("procedure_type")
        .agg(
            F.count(F.lit(1)).alias("n_lots"),
            F.avg("bids").alias("mean_bids"),
            F.count(F.when(F.col("bids") == 1, 1)).alias("n_single"),
        )
    )


def lots_per_tender_profile(raw: DataFrame) -> DataFrame:
    """Tenders and rows by number of distinct lots per tender."""
    per_tender = raw.groupBy("tender_id").agg(
        F.count_distinct("lot_row_nr").alias("n_lots"), F.count(F.lit(1)).alias("rows")
    )
    return per_tender.groupBy("n_lots").agg(
        F.count(F.lit(1)).alias("n_tenders"), F.sum("rows").alias("n_rows")
    )


def framework_share(raw: DataFrame) -> DataFrame:
    """Share of tenders run as framework agreements per country and year."""
    use_utc(raw.sparkSession)
    tenders = greatest_per_key(
        raw.select(
            "tender_id",
            parse_year("tender_year").alias("tender_year"),
            "tender_country",
            F.col("tender_isFrameworkAgreement").alias("flag"),
        ),
        ["tender_id"],
        ["tender_year", "tender_country", "flag"],
    )
    flag = F.col("flag")
    return (
        require(tenders, "tender_year", "tender_country")
        .groupBy("tender_country", "tender_year")
        .agg(
            F.count(F.lit(1)).alias("n_tenders"),
            F.count(F.when(flag == "yes", 1)).alias("n_framework"),
            F.count(F.when(flag.isin("yes", "no"), 1)).alias("n_known"),
        )
        .withColumn("framework_share", _share("n_framework", "n_known"))
    )


def supplier_concentration(raw: DataFrame) -> DataFrame:
    """Per buyer, the largest supplier's share of its spend and the
    Herfindahl index (sum of squared supplier shares).

    Two aggregations: per (buyer, bidder), then per buyer; the second only
    sees one row per pair, so a buyer with a tenth of all rows is cheap.
    """
    rows = require(
        raw.select("buyer_id", "bidder_id", parse_money("tender_finalPrice_EUR").alias("price")),
        "buyer_id", "bidder_id", "price",
    )
    pairs = rows.groupBy("buyer_id", "bidder_id").agg(F.sum("price").alias("s"))
    s = F.col("s").cast("double")
    per_buyer = pairs.groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("n_bidders"),
        F.sum("s").alias("total"),
        F.max(s).alias("top"),
        F.sum(s * s).alias("sum_sq"),
    )
    total = F.col("total").cast("double")
    return per_buyer.where(F.col("total") != 0).select(
        "buyer_id",
        "n_bidders",
        total.alias("total"),
        (F.col("top") / total).alias("top_share"),
        (F.col("sum_sq") / (total * total)).alias("hhi"),
    )


def cross_border_awards(raw: DataFrame) -> DataFrame:
    """Per buyer country, awards and the share going to foreign bidders."""
    awards = greatest_per_key(
        require(
            raw.where(F.col("bid_isWinning") == "yes"), "buyer_country", "bidder_country", "bidder_id"
        ),
        ["tender_id", "lot_row_nr", "bidder_id"],
        ["buyer_country", "bidder_country"],
    )
    return (
        awards.groupBy("buyer_country")
        .agg(
            F.count(F.lit(1)).alias("n_awards"),
            F.count(F.when(F.col("bidder_country") != F.col("buyer_country"), 1)).alias("n_foreign"),
        )
        .withColumn("foreign_share", F.col("n_foreign") / F.col("n_awards"))
    )


def procedure_mix_by_country(data: DataFrame) -> DataFrame:
    """Per country, distinct tenders run under each procedure and their share."""
    rows = require(data, "tender_country")
    mix = rows.groupBy("tender_country", "procedure_type").agg(
        F.count_distinct("tender_id").alias("n_tenders")
    )
    per_country = rows.groupBy("tender_country").agg(
        F.count_distinct("tender_id").alias("_country_tenders")
    )
    return mix.join(per_country, "tender_country").select(
        "tender_country",
        "procedure_type",
        "n_tenders",
        (F.col("n_tenders") / F.col("_country_tenders")).alias("share"),
    )


def winning_bid_revenue(raw: DataFrame) -> DataFrame:
    """Revenue per bidder from the bids it won, each bid credit counted once.

    Repeated and re-exported copies of a bid row collapse to one credit with
    the greatest price; every bidder of a consortium bid gets the whole price.
    """
    credits = greatest_per_key(
        require(raw.where(F.col("bid_isWinning") == "yes"), "bidder_id").select(
            "tender_id", "lot_row_nr", "bid_row_nr", "bidder_row_nr", "bidder_id",
            parse_money("bid_price_EUR").alias("price"),
        ),
        ["tender_id", "lot_row_nr", "bid_row_nr", "bidder_row_nr", "bidder_id"],
        ["price"],
    )
    out = credits.groupBy("bidder_id").agg(
        F.count_distinct("tender_id", "lot_row_nr").alias("n_wins"),
        F.sum("price").alias("revenue"),
    )
    return as_double(out, "revenue")


def new_supplier_entry(raw: DataFrame) -> DataFrame:
    """Per year, active bidders and bidders appearing for the first time.

    Each bidder's set of active years is gathered in one aggregation (a set
    bounded by the number of calendar years), so the first year and the
    yearly activity come from a single shuffle on ``bidder_id``.
    """
    use_utc(raw.sparkSession)
    years = require(
        raw.select("bidder_id", parse_year("tender_year").alias("tender_year")),
        "bidder_id", "tender_year",
    )
    per_bidder = years.groupBy("bidder_id").agg(F.collect_set("tender_year").alias("years"))
    active = per_bidder.select(
        F.explode("years").alias("tender_year"), F.array_min("years").alias("_first_year")
    )
    return active.groupBy("tender_year").agg(
        F.count(F.lit(1)).alias("n_active"),
        F.count(F.when(F.col("tender_year") == F.col("_first_year"), 1)).alias("n_new"),
    )


def repeat_buyer_supplier(raw: DataFrame, min_years: int = 3) -> DataFrame:
    """Buyer and supplier pairs whose awards recur in at least ``min_years`` years."""
    use_utc(raw.sparkSession)
    awards = require(
        raw.where(F.col("bid_isWinning") == "yes").select(
            "buyer_id", "bidder_id", "tender_id", "lot_row_nr",
            parse_year("tender_year").alias("tender_year"),
        ),
        "buyer_id", "bidder_id", "tender_year",
    )
    return (
        awards.groupBy("buyer_id", "bidder_id")
        .agg(
            F.count_distinct("tender_year").alias("n_years"),
            F.min("tender_year").alias("first_year"),
            F.max("tender_year").alias("last_year"),
            F.count_distinct("tender_id", "lot_row_nr").alias("n_lots"),
        )
        .where(F.col("n_years") >= min_years)
    )


def currency_mix(raw: DataFrame) -> DataFrame:
    """Rows and distinct tenders per country and national price currency."""
    return raw.groupBy("tender_country", "tender_finalPrice_currency").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("tender_id").alias("n_tenders")
    )


def single_bid_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of lots that received exactly one bid, per country and year. Reads the tables
    in ``folder``."""
    return single_bid_share(tender_rows(spark, folder))


def bids_per_lot_by_procedure_job(spark: SparkSession, folder: str) -> DataFrame:
    """Average number of bids per lot under each procedure type. Reads the tables in
    ``folder``."""
    return bids_per_lot_by_procedure(tender_rows(spark, folder))


def lots_per_tender_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tenders and rows by number of distinct lots per tender. Reads the tables in
    ``folder``."""
    return lots_per_tender_profile(tender_rows(spark, folder))


def framework_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of tenders run as framework agreements per country and year. Reads the tables
    in ``folder``."""
    return framework_share(tender_rows(spark, folder))


def supplier_concentration_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer, the largest supplier's share of its spend and the Herfindahl index (sum
    of squared supplier shares). Reads the tables in ``folder``."""
    return supplier_concentration(tender_rows(spark, folder))


def cross_border_awards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer country, awards and the share going to foreign bidders. Reads the tables
    in ``folder``."""
    return cross_border_awards(tender_rows(spark, folder))


def procedure_mix_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, distinct tenders run under each procedure and their share. Reads the
    tables in ``folder``."""
    return procedure_mix_by_country(curated_rows(spark, folder))


def winning_bid_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per bidder from the bids it won, each bid credit counted once. Reads the
    tables in ``folder``."""
    return winning_bid_revenue(tender_rows(spark, folder))


def new_supplier_entry_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, active bidders and bidders appearing for the first time. Reads the tables
    in ``folder``."""
    return new_supplier_entry(tender_rows(spark, folder))


def repeat_buyer_supplier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Buyer and supplier pairs whose awards recur in at least ``min_years`` years. Reads
    the tables in ``folder``."""
    return repeat_buyer_supplier(tender_rows(spark, folder))


def currency_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct tenders per country and national price currency. Reads the tables
    in ``folder``."""
    return currency_mix(tender_rows(spark, folder))


# Expected-result SQL (DuckDB) for the analyses above, over `tender_rows`.
_YEAR = f"CAST(year({timestamp_sql('tender_year')}) AS INTEGER)"

SINGLE_BID_SHARE_SQL = f"""
WITH lots AS (
  SELECT tender_id, lot_row_nr, max({int_sql('lot_bidsCount')}) AS bids, max({_YEAR}) AS tender_year,
         max(tender_country) AS tender_country
  FROM tender_rows GROUP BY tender_id, lot_row_nr)
SELECT tender_country, tender_year, count(*) AS n_lots, count(*) FILTER (WHERE bids = 1) AS n_single,
       count(*) FILTER (WHERE bids = 1) / count(*) AS single_share
FROM lots WHERE bids IS NOT NULL AND tender_year IS NOT NULL AND tender_country IS NOT NULL
GROUP BY tender_country, tender_year
"""

BIDS_PER_LOT_BY_PROCEDURE_SQL = f"""
WITH lots AS (
  SELECT tender_id, lot_row_nr, max({int_sql('lot_bidsCount')}) AS bids,
         max(tender_procedureType) AS procedure_type
  FROM tender_rows GROUP BY tender_id, lot_row_nr)
SELECT procedure_type, count(*) AS n_lots, avg(bids) AS mean_bids,
       count(*) FILTER (WHERE bids = 1) AS n_single
FROM lots WHERE bids IS NOT NULL GROUP BY procedure_type
"""

LOTS_PER_TENDER_PROFILE_SQL = """
WITH t AS (SELECT tender_id, count(DISTINCT lot_row_nr) AS n_lots, count(*) AS n
           FROM tender_rows GROUP BY tender_id)
SELECT n_lots, count(*) AS n_tenders, sum(n) AS n_rows FROM t GROUP BY n_lots
"""

FRAMEWORK_SHARE_SQL = f"""
WITH t AS (
  SELECT tender_id, max({_YEAR}) AS tender_year, max(tender_country) AS tender_country,
         max(tender_isFrameworkAgreement) AS flag
  FROM tender_rows GROUP BY tender_id)
SELECT tender_country, tender_year, count(*) AS n_tenders,
       count(*) FILTER (WHERE flag = 'yes') AS n_framework,
       count(*) FILTER (WHERE flag IN ('yes', 'no')) AS n_known,
       CASE WHEN count(*) FILTER (WHERE flag IN ('yes', 'no')) > 0 THEN
         count(*) FILTER (WHERE flag = 'yes') / count(*) FILTER (WHERE flag IN ('yes', 'no')) END
         AS framework_share
FROM t WHERE tender_year IS NOT NULL AND tender_country IS NOT NULL
GROUP BY tender_country, tender_year
"""

SUPPLIER_CONCENTRATION_SQL = f"""
WITH pairs AS (
  SELECT buyer_id, bidder_id, sum({money_sql('tender_finalPrice_EUR')}) AS s
  FROM tender_rows
  WHERE buyer_id IS NOT NULL AND bidder_id IS NOT NULL AND {money_sql('tender_finalPrice_EUR')} IS NOT NULL
  GROUP BY buyer_id, bidder_id),
b AS (
  SELECT buyer_id, count(*) AS n_bidders, sum(s) AS total, max(CAST(s AS DOUBLE)) AS top,
         sum(CAST(s AS DOUBLE) * CAST(s AS DOUBLE)) AS sum_sq
  FROM pairs GROUP BY buyer_id)
SELECT buyer_id, n_bidders, CAST(total AS DOUBLE) AS total, top / CAST(total AS DOUBLE) AS top_share,
       sum_sq / (CAST(total AS DOUBLE) * CAST(total AS DOUBLE)) AS hhi
FROM b WHERE total <> 0
"""

CROSS_BORDER_AWARDS_SQL = """
WITH a AS (
  SELECT tender_id, lot_row_nr, bidder_id, max(buyer_country) AS buyer_country,
         max(bidder_country) AS bidder_country
  FROM tender_rows
  WHERE bid_isWinning = 'yes' AND buyer_country IS NOT NULL AND bidder_country IS NOT NULL
        AND bidder_id IS NOT NULL
  GROUP BY tender_id, lot_row_nr, bidder_id)
SELECT buyer_country, count(*) AS n_awards,
       count(*) FILTER (WHERE bidder_country <> buyer_country) AS n_foreign,
       count(*) FILTER (WHERE bidder_country <> buyer_country) / count(*) AS foreign_share
FROM a GROUP BY buyer_country
"""

PROCEDURE_MIX_BY_COUNTRY_SQL = f"""
WITH data AS ({CURATED_ROWS_SQL}),
m AS (SELECT tender_country, procedure_type, count(DISTINCT tender_id) AS n_tenders
      FROM data WHERE tender_country IS NOT NULL GROUP BY tender_country, procedure_type),
c AS (SELECT tender_country, count(DISTINCT tender_id) AS n
      FROM data WHERE tender_country IS NOT NULL GROUP BY tender_country)
SELECT m.tender_country, m.procedure_type, m.n_tenders, m.n_tenders / c.n AS share
FROM m JOIN c ON c.tender_country = m.tender_country
"""

WINNING_BID_REVENUE_SQL = f"""
WITH c AS (
  SELECT tender_id, lot_row_nr, bid_row_nr, bidder_row_nr, bidder_id,
         max({money_sql('bid_price_EUR')}) AS price
  FROM tender_rows WHERE bid_isWinning = 'yes' AND bidder_id IS NOT NULL
  GROUP BY tender_id, lot_row_nr, bid_row_nr, bidder_row_nr, bidder_id)
SELECT bidder_id, count(DISTINCT (tender_id, lot_row_nr)) AS n_wins,
       CAST(sum(price) AS DOUBLE) AS revenue
FROM c GROUP BY bidder_id
"""

NEW_SUPPLIER_ENTRY_SQL = f"""
WITH y AS (SELECT DISTINCT bidder_id, {_YEAR} AS tender_year FROM tender_rows
           WHERE bidder_id IS NOT NULL AND {_YEAR} IS NOT NULL),
f AS (SELECT bidder_id, min(tender_year) AS first_year FROM y GROUP BY bidder_id)
SELECT y.tender_year, count(*) AS n_active, count(*) FILTER (WHERE y.tender_year = f.first_year) AS n_new
FROM y JOIN f USING (bidder_id) GROUP BY y.tender_year
"""

REPEAT_BUYER_SUPPLIER_SQL = f"""
WITH a AS (SELECT buyer_id, bidder_id, tender_id, lot_row_nr, {_YEAR} AS tender_year
           FROM tender_rows WHERE bid_isWinning = 'yes' AND buyer_id IS NOT NULL
           AND bidder_id IS NOT NULL AND {_YEAR} IS NOT NULL)
SELECT buyer_id, bidder_id, count(DISTINCT tender_year) AS n_years, min(tender_year) AS first_year,
       max(tender_year) AS last_year, count(DISTINCT (tender_id, lot_row_nr)) AS n_lots
FROM a GROUP BY buyer_id, bidder_id HAVING count(DISTINCT tender_year) >= 3
"""

CURRENCY_MIX_SQL = """
SELECT tender_country, tender_finalPrice_currency, count(*) AS n_rows,
       count(DISTINCT tender_id) AS n_tenders
FROM tender_rows GROUP BY tender_country, tender_finalPrice_currency
"""


def supplier_win_rate(raw: DataFrame) -> DataFrame:
    """Per bidder id: lots bid on, lots won and the win rate.

    A lot is a distinct (tender_id, lot_row_nr); a bidder won it when one of
    its rows on the lot has ``bid_isWinning`` exactly ``yes``. Repeated rows
    change nothing.
    """
    per_lot = greatest_per_key(
        require(raw, "bidder_id").select(
            "bidder_id", *LOT_KEY, (F.col("bid_isWinning") == "yes").alias("won")
        ),
        ["bidder_id", *LOT_KEY],
        ["won"],
    )
    return (
        per_lot.groupBy("bidder_id")
        .agg(
            F.count(F.lit(1)).alias("n_lots"),
            F.count(F.when(F.col("won"), 1)).alias("n_won"),
        )
        .withColumn("win_rate", F.col("n_won") / F.col("n_lots"))
    )


def consortium_share(raw: DataFrame) -> DataFrame:
    """Per country and year, awarded lots and the share won by a consortium.

    A lot is awarded when one of its rows has ``bid_isWinning`` exactly
    ``yes``, and won by a consortium when such a row also has
    ``bid_isConsortium`` exactly ``yes``; the lot's country and year are the
    greatest values among its rows.
    """
    use_utc(raw.sparkSession)
    winning = F.col("bid_isWinning") == "yes"
    lots = raw.groupBy(*LOT_KEY).agg(
        F.max("tender_country").alias("tender_country"),
        F.max(parse_year("tender_year")).alias("tender_year"),
        F.max(winning).alias("awarded"),
        F.max(winning & (F.col("bid_isConsortium") == "yes")).alias("consortium"),
    )
    return (
        require(lots.where(F.col("awarded")), "tender_country", "tender_year")
        .groupBy("tender_country", "tender_year")
        .agg(
            F.count(F.lit(1)).alias("n_awarded"),
            F.count(F.when(F.col("consortium"), 1)).alias("n_consortium"),
        )
        .withColumn("consortium_share", F.col("n_consortium") / F.col("n_awarded"))
    )


def division_single_bid_share(raw: DataFrame) -> DataFrame:
    """Single-bid share of lots per product division and year (NULL division
    is a group), to show which markets lack competition."""
    use_utc(raw.sparkSession)
    lots = greatest_per_key(
        raw.select(
            *LOT_KEY,
            parse_int("lot_bidsCount").alias("bids"),
            parse_year("tender_year").alias("tender_year"),
            "tender_mainCpv",
        ),
        LOT_KEY,
        ["bids", "tender_year", "tender_mainCpv"],
    )
    return (
        require(lots, "bids", "tender_year")
        .groupBy(cpv_division("tender_mainCpv").alias("division"), "tender_year")
        .agg(
            F.count(F.lit(1)).alias("n_lots"),
            F.count(F.when(F.col("bids") == 1, 1)).alias("n_single"),
        )
        .withColumn("single_share", F.col("n_single") / F.col("n_lots"))
    )


def supplier_win_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per bidder id: lots bid on, lots won and the win rate. Reads the tables in
    ``folder``."""
    return supplier_win_rate(tender_rows(spark, folder))


def consortium_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and year, awarded lots and the share won by a consortium. Reads the
    tables in ``folder``."""
    return consortium_share(tender_rows(spark, folder))


def division_single_bid_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Single-bid share of lots per product division and year (NULL division is a group),
    to show which markets lack competition. Reads the tables in ``folder``."""
    return division_single_bid_share(tender_rows(spark, folder))


SUPPLIER_WIN_RATE_SQL = """
WITH l AS (SELECT bidder_id, tender_id, lot_row_nr, bool_or(coalesce(bid_isWinning = 'yes', FALSE)) AS won
           FROM tender_rows WHERE bidder_id IS NOT NULL GROUP BY bidder_id, tender_id, lot_row_nr)
SELECT bidder_id, count(*) AS n_lots, count(*) FILTER (WHERE won) AS n_won,
       count(*) FILTER (WHERE won) / count(*) AS win_rate
FROM l GROUP BY bidder_id
"""

CONSORTIUM_SHARE_SQL = f"""
WITH l AS (
  SELECT tender_id, lot_row_nr, max(tender_country) AS tender_country, max({_YEAR}) AS tender_year,
         bool_or(bid_isWinning = 'yes') AS awarded,
         bool_or(bid_isWinning = 'yes' AND bid_isConsortium = 'yes') AS consortium
  FROM tender_rows GROUP BY tender_id, lot_row_nr)
SELECT tender_country, tender_year, count(*) AS n_awarded,
       count(*) FILTER (WHERE consortium) AS n_consortium,
       count(*) FILTER (WHERE consortium) / count(*) AS consortium_share
FROM l WHERE awarded AND tender_country IS NOT NULL AND tender_year IS NOT NULL
GROUP BY tender_country, tender_year
"""

DIVISION_SINGLE_BID_SHARE_SQL = f"""
WITH lots AS (
  SELECT tender_id, lot_row_nr, max({int_sql('lot_bidsCount')}) AS bids, max({_YEAR}) AS tender_year,
         max(tender_mainCpv) AS cpv
  FROM tender_rows GROUP BY tender_id, lot_row_nr)
SELECT CASE WHEN regexp_full_match(cpv, '[0-9]{{8}}') THEN substr(cpv, 1, 2) END AS division,
       tender_year, count(*) AS n_lots, count(*) FILTER (WHERE bids = 1) AS n_single,
       count(*) FILTER (WHERE bids = 1) / count(*) AS single_share
FROM lots WHERE bids IS NOT NULL AND tender_year IS NOT NULL GROUP BY 1, 2
"""


def award_concentration_by_division(raw: DataFrame) -> DataFrame:
    """Per product division and year, how concentrated awarded value is on
    the winning bidders: their number, the total, the largest bidder's share
    and the Herfindahl index.

    Won bids are counted once per (tender_id, lot_row_nr, bid_row_nr,
    bidder_row_nr, bidder_id) with the greatest price, code and year among
    their copies; groups whose total is NULL or zero are dropped.
    """
    use_utc(raw.sparkSession)
    key = ["tender_id", "lot_row_nr", "bid_row_nr", "bidder_row_nr", "bidder_id"]
    credits = greatest_per_key(
        require(raw.where(F.col("bid_isWinning") == "yes"), "bidder_id").select(
            *key,
            parse_money("bid_price_EUR").alias("price"),
            "tender_mainCpv",
            parse_year("tender_year").alias("tender_year"),
        ),
        key,
        ["price", "tender_mainCpv", "tender_year"],
    )
    per_bidder = (
        require(credits, "tender_year")
        .groupBy(cpv_division("tender_mainCpv").alias("division"), "tender_year", "bidder_id")
        .agg(F.sum("price").alias("s"))
    )
    s = F.col("s").cast("double")
    groups = per_bidder.groupBy("division", "tender_year").agg(
        F.count(F.lit(1)).alias("n_bidders"),
        F.sum("s").alias("total"),
        F.max(s).alias("top"),
        F.sum(s * s).alias("sum_sq"),
    )
    total = F.col("total").cast("double")
    return groups.where(F.col("total") != 0).select(
        "division",
        "tender_year",
        "n_bidders",
        total.alias("total"),
        (F.col("top") / total).alias("top_share"),
        (F.col("sum_sq") / (total * total)).alias("hhi"),
    )


def repeat_single_bid_buyers(raw: DataFrame, min_years: int = 3) -> DataFrame:
    """Buyers whose lots received a single bid in at least ``min_years``
    different years: lots with a known bid count, single-bid lots, their
    share and the number of years with a single-bid lot.

    A lot is a distinct (tender_id, lot_row_nr) with the greatest bid count,
    year and buyer id among its rows.
    """
    use_utc(raw.sparkSession)
    lots = greatest_per_key(
        raw.select(
            *LOT_KEY,
            parse_int("lot_bidsCount").alias("bids"),
            parse_year("tender_year").alias("tender_year"),
            "buyer_id",
        ),
        LOT_KEY,
        ["bids", "tender_year", "buyer_id"],
    )
    single = F.col("bids") == 1
    return (
        require(lots, "bids", "buyer_id")
        .groupBy("buyer_id")
        .agg(
            F.count(F.lit(1)).alias("n_lots"),
            F.count(F.when(single, 1)).alias("n_single"),
            F.count_distinct(F.when(single, F.col("tender_year"))).alias("n_single_years"),
        )
        .where(F.col("n_single_years") >= min_years)
        .withColumn("single_share", F.col("n_single") / F.col("n_lots"))
    )


def award_concentration_by_division_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per product division and year, how concentrated awarded value is on the winning
    bidders: their number, the total, the largest bidder's share and the Herfindahl
    index. Reads the tables in ``folder``."""
    return award_concentration_by_division(tender_rows(spark, folder))


def repeat_single_bid_buyers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers whose lots received a single bid in at least ``min_years`` different years:
    lots with a known bid count, single-bid lots, their share and the number of years
    with a single-bid lot. Reads the tables in ``folder``."""
    return repeat_single_bid_buyers(tender_rows(spark, folder))


AWARD_CONCENTRATION_BY_DIVISION_SQL = f"""
WITH c AS (
  SELECT tender_id, lot_row_nr, bid_row_nr, bidder_row_nr, bidder_id,
         max({money_sql('bid_price_EUR')}) AS price, max(tender_mainCpv) AS cpv, max({_YEAR}) AS tender_year
  FROM tender_rows WHERE bid_isWinning = 'yes' AND bidder_id IS NOT NULL
  GROUP BY tender_id, lot_row_nr, bid_row_nr, bidder_row_nr, bidder_id),
b AS (
  SELECT CASE WHEN regexp_full_match(cpv, '[0-9]{{8}}') THEN substr(cpv, 1, 2) END AS division,
         tender_year, bidder_id, sum(price) AS s
  FROM c WHERE tender_year IS NOT NULL GROUP BY 1, 2, 3),
g AS (
  SELECT division, tender_year, count(*) AS n_bidders, sum(s) AS total, max(CAST(s AS DOUBLE)) AS top,
         sum(CAST(s AS DOUBLE) * CAST(s AS DOUBLE)) AS sum_sq
  FROM b GROUP BY division, tender_year)
SELECT division, tender_year, n_bidders, CAST(total AS DOUBLE) AS total, top / CAST(total AS DOUBLE) AS top_share,
       sum_sq / (CAST(total AS DOUBLE) * CAST(total AS DOUBLE)) AS hhi
FROM g WHERE total <> 0
"""

REPEAT_SINGLE_BID_BUYERS_SQL = f"""
WITH lots AS (
  SELECT tender_id, lot_row_nr, max({int_sql('lot_bidsCount')}) AS bids, max({_YEAR}) AS tender_year,
         max(buyer_id) AS buyer_id
  FROM tender_rows GROUP BY tender_id, lot_row_nr)
SELECT buyer_id, count(*) AS n_lots, count(*) FILTER (WHERE bids = 1) AS n_single,
       count(DISTINCT tender_year) FILTER (WHERE bids = 1) AS n_single_years,
       count(*) FILTER (WHERE bids = 1) / count(*) AS single_share
FROM lots WHERE bids IS NOT NULL AND buyer_id IS NOT NULL
GROUP BY buyer_id HAVING count(DISTINCT tender_year) FILTER (WHERE bids = 1) >= 3
"""


def bid_discount_by_procedure(raw: DataFrame) -> DataFrame:
    """How far winning bids fall below the lot estimate, per procedure type.

    A winning bid is a distinct (tender_id, lot_row_nr, bid_row_nr) with a
    row whose ``bid_isWinning`` is exactly ``yes``; its price, lot estimate
    and procedure are the greatest among its rows. Bids with a price and an
    estimate above zero count. Per procedure (NULL a group): ``n_bids``,
    ``mean_discount`` (mean of 1 - price / estimate) and ``total_discount``
    (1 - sum of prices / sum of estimates).
    """
    bids = greatest_per_key(
        raw.where(F.col("bid_isWinning") == "yes").select(
            "tender_id", "lot_row_nr", "bid_row_nr",
            parse_money("bid_price_EUR").alias("price"),
            parse_money("lot_estimatedPrice_EUR").alias("estimate"),
            F.col("tender_procedureType").alias("procedure_type"),
        ),
        ["tender_id", "lot_row_nr", "bid_row_nr"],
        ["price", "estimate", "procedure_type"],
    ).where((F.col("price") > 0) & (F.col("estimate") > 0))
    ratio = F.col("price").cast("double") / F.col("estimate").cast("double")
    return bids.groupBy("procedure_type").agg(
        F.count(F.lit(1)).alias("n_bids"),
        F.avg(F.lit(1.0) - ratio).alias("mean_discount"),
        (F.lit(1.0) - F.sum("price").cast("double") / F.sum("estimate").cast("double")).alias("total_discount"),
    )


def bid_discount_by_procedure_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far winning bids fall below the lot estimate, per procedure type. Reads the
    tables in ``folder``."""
    return bid_discount_by_procedure(tender_rows(spark, folder))


BID_DISCOUNT_BY_PROCEDURE_SQL = f"""
WITH b AS (
  SELECT tender_id, lot_row_nr, bid_row_nr, max({money_sql('bid_price_EUR')}) AS price,
         max({money_sql('lot_estimatedPrice_EUR')}) AS estimate, max(tender_procedureType) AS procedure_type
  FROM tender_rows WHERE bid_isWinning = 'yes' GROUP BY tender_id, lot_row_nr, bid_row_nr)
SELECT procedure_type, count(*) AS n_bids,
       avg(1.0 - CAST(price AS DOUBLE) / CAST(estimate AS DOUBLE)) AS mean_discount,
       1.0 - CAST(sum(price) AS DOUBLE) / CAST(sum(estimate) AS DOUBLE) AS total_discount
FROM b WHERE price > 0 AND estimate > 0 GROUP BY procedure_type
"""


def new_supplier_share_by_buyer(raw: DataFrame) -> DataFrame:
    """Per buyer id and year, awarded lots and the share won by a bidder the
    buyer had never awarded before.

    Award rows have ``bid_isWinning`` exactly ``yes`` and known buyer id,
    bidder id and year. A (buyer, bidder) pair is new in the first year it
    has an award; a lot counts as won by a new supplier when any of its
    winners is new to the buyer that year. Both aggregations key on the
    (buyer, bidder) pair, so the central purchasing body's awards spread
    over its many bidders.
    """
    use_utc(raw.sparkSession)
    awards = require(
        raw.where(F.col("bid_isWinning") == "yes").select(
            "buyer_id", "bidder_id", *LOT_KEY, parse_year("tender_year").alias("tender_year")
        ),
        "buyer_id", "bidder_id", "tender_year",
    )
    first = awards.groupBy("buyer_id", "bidder_id").agg(F.min("tender_year").alias("_first"))
    lots = awards.join(first, ["buyer_id", "bidder_id"]).groupBy(
        "buyer_id", "tender_year", *LOT_KEY
    ).agg(F.max(F.col("tender_year") == F.col("_first")).alias("_new"))
    return (
        lots.groupBy("buyer_id", "tender_year")
        .agg(
            F.count(F.lit(1)).alias("n_lots"),
            F.count(F.when(F.col("_new"), 1)).alias("n_new_supplier_lots"),
        )
        .withColumn("new_supplier_share", F.col("n_new_supplier_lots") / F.col("n_lots"))
    )


def new_supplier_share_by_buyer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer id and year, awarded lots and the share won by a bidder the buyer had
    never awarded before. Reads the tables in ``folder``."""
    return new_supplier_share_by_buyer(tender_rows(spark, folder))


NEW_SUPPLIER_SHARE_BY_BUYER_SQL = f"""
WITH a AS (
  SELECT buyer_id, bidder_id, tender_id, lot_row_nr, {_YEAR} AS tender_year FROM tender_rows
  WHERE bid_isWinning = 'yes' AND buyer_id IS NOT NULL AND bidder_id IS NOT NULL AND {_YEAR} IS NOT NULL),
f AS (SELECT buyer_id, bidder_id, min(tender_year) AS first_year FROM a GROUP BY buyer_id, bidder_id),
l AS (
  SELECT a.buyer_id, a.tender_year, a.tender_id, a.lot_row_nr, bool_or(a.tender_year = f.first_year) AS is_new
  FROM a JOIN f ON f.buyer_id = a.buyer_id AND f.bidder_id = a.bidder_id
  GROUP BY a.buyer_id, a.tender_year, a.tender_id, a.lot_row_nr)
SELECT buyer_id, tender_year, count(*) AS n_lots, count(*) FILTER (WHERE is_new) AS n_new_supplier_lots,
       count(*) FILTER (WHERE is_new) / count(*) AS new_supplier_share
FROM l GROUP BY buyer_id, tender_year
"""
