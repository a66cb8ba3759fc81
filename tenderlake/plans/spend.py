"""Spend analyses beyond the published reports.

Row-level totals follow the published reports (a tender's price counts once
per row it has). The "per tender" analyses first reduce rows to one per
tender with :func:`greatest_per_key`, correcting that multiplication; the
reduction is a hash aggregate on ``tender_id`` with partial aggregation, so
a framework tender with hundreds of rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.functions.parse import cpv_division, parse_money, parse_timestamp, parse_year
from tenderlake.operators.curate import CURATED_ROWS_SQL, money_sql, timestamp_sql
from tenderlake.operators.relational import (
    as_double,
    greatest_per_key,
    keep_top_groups,
    require,
    top_k,
    total,
    total_by,
)
from tenderlake.plans.inputs import curated_rows
from tenderlake.plans.reports import values_by_country
from tenderlake.session import use_utc
from tenderlake.sources.tables import read_table, tender_rows


def spend_once_per_tender(data: DataFrame) -> DataFrame:
    """Spend per year and country counting each tender's price once."""
    tenders = greatest_per_key(
        data, ["tender_id"], ["tender_year", "tender_country", "final_price"]
    )
    out = (
        require(tenders, "tender_year", "tender_country")
        .groupBy("tender_year", "tender_country")
        .agg(F.count(F.lit(1)).alias("n_tenders"), total().alias("amount"))
    )
    return as_double(out, "amount")


def activity_split_spend(data: DataFrame) -> DataFrame:
    """Spend per single buyer activity.

    Activity lists are split at commas, pieces trimmed, empty pieces
    dropped and repeats within one list counted once; each row counts fully
    toward every activity it names.
    """
    pieces = F.array_distinct(
        F.filter(
            F.transform(F.split("buyers_activities", ","), lambda s: F.trim(s)),
            lambda s: s != F.lit(""),
        )
    )
    exploded = require(data, "buyers_activities").select(
        F.explode(pieces).alias("activity"), "final_price"
    )
    out = exploded.groupBy("activity").agg(
        F.count(F.lit(1)).alias("n_rows"), total().alias("amount")
    )
    return as_double(out, "amount")


def eu_funded_share(data: DataFrame) -> DataFrame:
    """Per country and year, spend split by EU funding flag and the EU share."""
    price = F.col("final_price")
    flag = F.col("eu_funded")
    out = (
        require(data, "tender_country", "tender_year")
        .groupBy("tender_country", "tender_year")
        .agg(
            F.sum(price).alias("amount"),
            F.sum(F.when(flag, price)).alias("amount_eu"),
            F.sum(F.when(~flag, price)).alias("amount_not_eu"),
            F.sum(F.when(flag.isNull(), price)).alias("amount_unknown"),
        )
    )
    out = as_double(out, "amount", "amount_eu", "amount_not_eu", "amount_unknown")
    return out.withColumn(
        "share_eu",
        F.when(F.col("amount") != 0, F.col("amount_eu") / F.col("amount")),
    )


def spend_by_buyer_type(data: DataFrame) -> DataFrame:
    """Spend and distinct tenders per buyer type; NULL type is a group."""
    out = data.groupBy("buyer_type").agg(
        F.count_distinct("tender_id").alias("n_tenders"), total().alias("amount")
    )
    return as_double(out, "amount")


def purchase_type_by_year(data: DataFrame) -> DataFrame:
    """Yearly spend and distinct tenders by purchase type (works, supplies, services)."""
    out = (
        require(data, "tender_year")
        .groupBy("tender_year", "purchase_type")
        .agg(F.count_distinct("tender_id").alias("n_tenders"), total().alias("amount"))
    )
    return as_double(out, "amount")


def award_criteria_profile(data: DataFrame) -> DataFrame:
    """Rows and distinct tenders per number of award criteria (NULL is a group)."""
    return data.groupBy("award_criteria_count").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("tender_id").alias("n_tenders")
    )


def largest_buyers(data: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` buying bodies with the largest spend, by name as published."""
    totals = total_by(require(data, "buyer_name"), ["buyer_name"], "value")
    return as_double(top_k(totals, "value", n, ["buyer_name"]), "value")


def buyer_supplier_pairs(data: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` buyer and bidder pairs with the largest total awarded value."""
    totals = (
        require(data, "buyer_name", "bidder_name")
        .groupBy("buyer_name", "bidder_name")
        .agg(total().alias("value"), F.count_distinct("tender_id").alias("n_tenders"))
    )
    ranked = top_k(totals, "value", n, ["buyer_name", "bidder_name", "n_tenders"])
    return as_double(ranked, "value")


def largest_tender_per_country(data: DataFrame) -> DataFrame:
    """For every country, its curated row with the highest final price.

    ``row_number() == 1`` over a window lets Spark insert a per-partition
    group limit before the shuffle, so only one candidate row per country
    and partition moves, however many rows a country has.
    """
    order = Window.partitionBy("tender_country").orderBy(
        F.col("final_price").desc(),
        *[F.col(c).asc_nulls_last() for c in ("tender_id", "tender_date", "buyer_name", "bidder_name")],
    )
    best = (
        require(data, "tender_country", "final_price")
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select("tender_country", "tender_id", "tender_date", "buyer_name", "bidder_name", "final_price")
    )
    return as_double(best, "final_price")


def country_growth(data: DataFrame) -> DataFrame:
    """Year-on-year change of each country's spend, from values_by_country.

    A missing year is not bridged: the previous amount is taken only from the
    row for exactly one year earlier. The window holds one country's years.
    """
    by_country = values_by_country(data)
    w = Window.partitionBy("tender_country").orderBy("tender_year")
    prev_year = F.lag("tender_year").over(w)
    prev_amount = F.when(prev_year == F.col("tender_year") - 1, F.lag("amount").over(w))
    out = by_country.select(
        "tender_country", "tender_year", "amount", prev_amount.alias("prev_amount")
    )
    growth = F.when(
        F.col("prev_amount") != 0,
        (F.col("amount") - F.col("prev_amount")) / F.col("prev_amount"),
    )
    return out.withColumn("growth", growth)


def cumulative_bidder_revenue(data: DataFrame, n: int = 15) -> DataFrame:
    """Running revenue over the years for the largest bidders' yearly revenues."""
    kept = keep_top_groups(data, "bidder_name", n)
    yearly = total_by(
        require(kept, "tender_year", "final_price"), ["tender_year", "bidder_name"], "amount"
    )
    w = (
        Window.partitionBy("bidder_name")
        .orderBy("tender_year")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = yearly.select(
        "bidder_name", "tender_year", "amount", F.sum("amount").over(w).alias("cumulative")
    )
    return as_double(out, "amount", "cumulative")


def bidder_rank_by_year(data: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest bidders of every year, ranked within the year.

    The ``row_number() <= n`` filter is planned as a per-partition group
    limit ahead of the shuffle, so a year's partition receives at most ``n``
    candidates from each upstream partition.
    """
    yearly = total_by(
        require(data, "tender_year", "bidder_name"), ["tender_year", "bidder_name"], "revenue"
    )
    w = Window.partitionBy("tender_year").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("bidder_name").asc()
    )
    ranked = (
        yearly.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("tender_year", "rank", "bidder_name", "revenue")
    )
    return as_double(ranked, "revenue")


def country_spend_named(data: DataFrame, countries: DataFrame) -> DataFrame:
    """values_by_country with each code's name from the country list.

    A list code matches after trimming blanks and upper-casing (``SI `` and
    ``lu`` match ``SI`` and ``LU``); no other mapping, so ``GR`` does not
    match ``EL``. The list is first reduced to one name per code, so repeated
    list rows add nothing.
    """
    names = (
        countries.where(F.col("iso2").isNotNull())
        .groupBy(F.upper(F.trim("iso2")).alias("tender_country"))
        .agg(F.min("country_name").alias("country_name"))
    )
    return values_by_country(data).join(names, "tender_country", "left").select(
        "tender_year", "tender_country", "country_name", "amount"
    )


def cpv_division_spend(raw: DataFrame) -> DataFrame:
    """Spend per product division and year, each tender counted once."""
    use_utc(raw.sparkSession)
    typed = raw.select(
        "tender_id",
        parse_year("tender_year").alias("tender_year"),
        parse_money("tender_finalPrice_EUR").alias("final_price"),
        "tender_mainCpv",
    )
    tenders = greatest_per_key(typed, ["tender_id"], ["tender_year", "final_price", "tender_mainCpv"])
    out = (
        require(tenders, "tender_year")
        .groupBy(cpv_division("tender_mainCpv").alias("division"), "tender_year")
        .agg(F.count(F.lit(1)).alias("n_tenders"), total().alias("amount"))
    )
    return as_double(out, "amount")


def price_vs_estimate(raw: DataFrame) -> DataFrame:
    """How final prices compare with estimates per procedure, each tender once."""
    typed = raw.select(
        "tender_id",
        F.col("tender_procedureType").alias("procedure_type"),
        parse_money("tender_estimatedPrice_EUR").alias("estimate"),
        parse_money("tender_finalPrice_EUR").alias("final"),
    )
    tenders = greatest_per_key(typed, ["tender_id"], ["procedure_type", "estimate", "final"])
    kept = tenders.where((F.col("estimate") > 0) & (F.col("final") > 0))
    return kept.groupBy("procedure_type").agg(
        F.count(F.lit(1)).alias("n_tenders"),
        F.avg(F.col("final").cast("double") / F.col("estimate").cast("double")).alias("mean_ratio"),
        (F.sum("final").cast("double") / F.sum("estimate").cast("double")).alias("total_ratio"),
    )


def award_decision_lag(raw: DataFrame) -> DataFrame:
    """Days from bid deadline to award decision per country and year, each tender once."""
    use_utc(raw.sparkSession)
    typed = raw.select(
        "tender_id",
        "tender_country",
        parse_year("tender_year").alias("tender_year"),
        parse_timestamp("tender_bidDeadline").alias("deadline"),
        parse_timestamp("tender_awardDecisionDate").alias("decision"),
    )
    tenders = greatest_per_key(
        typed, ["tender_id"], ["tender_country", "tender_year", "deadline", "decision"]
    )
    lag = F.datediff(F.to_date("decision"), F.to_date("deadline"))
    return (
        require(tenders, "tender_country", "tender_year", "deadline", "decision")
        .select("tender_country", "tender_year", lag.alias("days"))
        .groupBy("tender_country", "tender_year")
        .agg(
            F.count(F.lit(1)).alias("n_tenders"),
            F.min("days").alias("min_days"),
            F.max("days").alias("max_days"),
            F.avg("days").alias("mean_days"),
        )
    )


def spend_once_per_tender_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per year and country counting each tender's price once. Reads the tables in
    ``folder``."""
    return spend_once_per_tender(curated_rows(spark, folder))


def activity_split_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per single buyer activity. Reads the tables in ``folder``."""
    return activity_split_spend(curated_rows(spark, folder))


def eu_funded_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and year, spend split by EU funding flag and the EU share. Reads the
    tables in ``folder``."""
    return eu_funded_share(curated_rows(spark, folder))


def spend_by_buyer_type_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and distinct tenders per buyer type; NULL type is a group. Reads the tables in
    ``folder``."""
    return spend_by_buyer_type(curated_rows(spark, folder))


def purchase_type_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly spend and distinct tenders by purchase type (works, supplies, services).
    Reads the tables in ``folder``."""
    return purchase_type_by_year(curated_rows(spark, folder))


def award_criteria_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct tenders per number of award criteria (NULL is a group). Reads the
    tables in ``folder``."""
    return award_criteria_profile(curated_rows(spark, folder))


def largest_buyers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` buying bodies with the largest spend, by name as published. Reads the
    tables in ``folder``."""
    return largest_buyers(curated_rows(spark, folder))


def buyer_supplier_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` buyer and bidder pairs with the largest total awarded value. Reads the
    tables in ``folder``."""
    return buyer_supplier_pairs(curated_rows(spark, folder))


def largest_tender_per_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every country, its curated row with the highest final price. Reads the tables in
    ``folder``."""
    return largest_tender_per_country(curated_rows(spark, folder))


def country_growth_job(spark: SparkSession, folder: str) -> DataFrame:
    """Year-on-year change of each country's spend, from values_by_country. Reads the
    tables in ``folder``."""
    return country_growth(curated_rows(spark, folder))


def cumulative_bidder_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running revenue over the years for the largest bidders' yearly revenues. Reads the
    tables in ``folder``."""
    return cumulative_bidder_revenue(curated_rows(spark, folder))


def bidder_rank_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` largest bidders of every year, ranked within the year. Reads the tables in
    ``folder``."""
    return bidder_rank_by_year(curated_rows(spark, folder))


def country_spend_named_job(spark: SparkSession, folder: str) -> DataFrame:
    """values_by_country with each code's name from the country list. Reads the tables in
    ``folder``."""
    return country_spend_named(curated_rows(spark, folder), read_table(spark, folder, "country_codes"))


def cpv_division_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per product division and year, each tender counted once. Reads the tables in
    ``folder``."""
    return cpv_division_spend(tender_rows(spark, folder))


def price_vs_estimate_job(spark: SparkSession, folder: str) -> DataFrame:
    """How final prices compare with estimates per procedure, each tender once. Reads the
    tables in ``folder``."""
    return price_vs_estimate(tender_rows(spark, folder))


def award_decision_lag_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days from bid deadline to award decision per country and year, each tender once.
    Reads the tables in ``folder``."""
    return award_decision_lag(tender_rows(spark, folder))


# Expected-result SQL (DuckDB) for the analyses above, over the `tender_rows` and
# `country_codes` tables.
_DATA = f"WITH data AS ({CURATED_ROWS_SQL})\n"
_YEAR = f"CAST(year({timestamp_sql('tender_year')}) AS INTEGER)"

SPEND_ONCE_PER_TENDER_SQL = _DATA + """,
t AS (SELECT tender_id, max(tender_year) AS tender_year, max(tender_country) AS tender_country,
             max(final_price) AS final_price FROM data GROUP BY tender_id)
SELECT tender_year, tender_country, count(*) AS n_tenders, CAST(sum(final_price) AS DOUBLE) AS amount
FROM t WHERE tender_year IS NOT NULL AND tender_country IS NOT NULL
GROUP BY tender_year, tender_country
"""

ACTIVITY_SPLIT_SPEND_SQL = _DATA + """,
pieces AS (
  SELECT list_distinct(list_filter(list_transform(string_split(buyers_activities, ','), lambda s: trim(s)),
                                   lambda s: s <> '')) AS acts, final_price
  FROM data WHERE buyers_activities IS NOT NULL)
SELECT activity, count(*) AS n_rows, CAST(sum(final_price) AS DOUBLE) AS amount
FROM (SELECT unnest(acts) AS activity, final_price FROM pieces)
GROUP BY activity
"""

EU_FUNDED_SHARE_SQL = _DATA + """
SELECT tender_country, tender_year,
  CAST(sum(final_price) AS DOUBLE) AS amount,
  CAST(sum(final_price) FILTER (WHERE eu_funded) AS DOUBLE) AS amount_eu,
  CAST(sum(final_price) FILTER (WHERE NOT eu_funded) AS DOUBLE) AS amount_not_eu,
  CAST(sum(final_price) FILTER (WHERE eu_funded IS NULL) AS DOUBLE) AS amount_unknown,
  CASE WHEN sum(final_price) <> 0 THEN CAST(sum(final_price) FILTER (WHERE eu_funded) AS DOUBLE)
       / CAST(sum(final_price) AS DOUBLE) END AS share_eu
FROM data WHERE tender_country IS NOT NULL AND tender_year IS NOT NULL
GROUP BY tender_country, tender_year
"""

SPEND_BY_BUYER_TYPE_SQL = _DATA + """
SELECT buyer_type, count(DISTINCT tender_id) AS n_tenders, CAST(sum(final_price) AS DOUBLE) AS amount
FROM data GROUP BY buyer_type
"""

PURCHASE_TYPE_BY_YEAR_SQL = _DATA + """
SELECT tender_year, purchase_type, count(DISTINCT tender_id) AS n_tenders,
       CAST(sum(final_price) AS DOUBLE) AS amount
FROM data WHERE tender_year IS NOT NULL GROUP BY tender_year, purchase_type
"""

AWARD_CRITERIA_PROFILE_SQL = _DATA + """
SELECT award_criteria_count, count(*) AS n_rows, count(DISTINCT tender_id) AS n_tenders
FROM data GROUP BY award_criteria_count
"""

LARGEST_BUYERS_SQL = _DATA + """
SELECT buyer_name, CAST(value AS DOUBLE) AS value FROM (
  SELECT buyer_name, sum(final_price) AS value FROM data WHERE buyer_name IS NOT NULL
  GROUP BY buyer_name ORDER BY value DESC NULLS LAST, buyer_name ASC NULLS LAST LIMIT 15)
ORDER BY value DESC NULLS LAST, buyer_name ASC NULLS LAST
"""

BUYER_SUPPLIER_PAIRS_SQL = _DATA + """
SELECT buyer_name, bidder_name, CAST(value AS DOUBLE) AS value, n_tenders FROM (
  SELECT buyer_name, bidder_name, sum(final_price) AS value, count(DISTINCT tender_id) AS n_tenders
  FROM data WHERE buyer_name IS NOT NULL AND bidder_name IS NOT NULL
  GROUP BY buyer_name, bidder_name
  ORDER BY value DESC NULLS LAST, buyer_name ASC NULLS LAST, bidder_name ASC NULLS LAST,
           n_tenders ASC NULLS LAST
  LIMIT 25)
ORDER BY value DESC NULLS LAST, buyer_name ASC NULLS LAST, bidder_name ASC NULLS LAST,
         n_tenders ASC NULLS LAST
"""

LARGEST_TENDER_PER_COUNTRY_SQL = _DATA + """
SELECT tender_country, tender_id, tender_date, buyer_name, bidder_name,
       CAST(final_price AS DOUBLE) AS final_price
FROM (
  SELECT *, row_number() OVER (PARTITION BY tender_country ORDER BY final_price DESC,
    tender_id ASC NULLS LAST, tender_date ASC NULLS LAST, buyer_name ASC NULLS LAST,
    bidder_name ASC NULLS LAST) AS rn
  FROM data WHERE tender_country IS NOT NULL AND final_price IS NOT NULL)
WHERE rn = 1
"""

_VALUES_BY_COUNTRY = """
v AS (SELECT tender_year, tender_country, sum(final_price) AS amount FROM data
      WHERE tender_year IS NOT NULL AND tender_country IS NOT NULL
      GROUP BY tender_year, tender_country)
"""

COUNTRY_GROWTH_SQL = _DATA + "," + _VALUES_BY_COUNTRY + """
SELECT v.tender_country, v.tender_year, CAST(v.amount AS DOUBLE) AS amount,
       CAST(p.amount AS DOUBLE) AS prev_amount,
       CASE WHEN p.amount <> 0 THEN (CAST(v.amount AS DOUBLE) - CAST(p.amount AS DOUBLE))
            / CAST(p.amount AS DOUBLE) END AS growth
FROM v LEFT JOIN v p ON p.tender_country = v.tender_country AND p.tender_year = v.tender_year - 1
"""

CUMULATIVE_BIDDER_REVENUE_SQL = _DATA + """,
ranked AS (
  SELECT bidder_name, sum(final_price) AS amount FROM data GROUP BY bidder_name
  ORDER BY amount DESC NULLS LAST, bidder_name ASC NULLS LAST LIMIT 15),
y AS (
  SELECT d.tender_year, d.bidder_name, sum(d.final_price) AS amount
  FROM data d JOIN ranked r ON r.bidder_name = d.bidder_name
  WHERE d.tender_year IS NOT NULL AND d.final_price IS NOT NULL
  GROUP BY d.tender_year, d.bidder_name)
SELECT bidder_name, tender_year, CAST(amount AS DOUBLE) AS amount,
  CAST(sum(amount) OVER (PARTITION BY bidder_name ORDER BY tender_year
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative
FROM y
"""

BIDDER_RANK_BY_YEAR_SQL = _DATA + """
SELECT tender_year, CAST(rank AS INTEGER) AS rank, bidder_name, CAST(revenue AS DOUBLE) AS revenue FROM (
  SELECT tender_year, bidder_name, revenue, row_number() OVER (PARTITION BY tender_year
         ORDER BY revenue DESC NULLS LAST, bidder_name ASC) AS rank
  FROM (SELECT tender_year, bidder_name, sum(final_price) AS revenue FROM data
        WHERE tender_year IS NOT NULL AND bidder_name IS NOT NULL
        GROUP BY tender_year, bidder_name))
WHERE rank <= 10
"""

COUNTRY_SPEND_NAMED_SQL = _DATA + "," + _VALUES_BY_COUNTRY + """,
names AS (SELECT upper(trim(iso2)) AS code, min(country_name) AS country_name
          FROM country_codes WHERE iso2 IS NOT NULL GROUP BY upper(trim(iso2)))
SELECT v.tender_year, v.tender_country, n.country_name, CAST(v.amount AS DOUBLE) AS amount
FROM v LEFT JOIN names n ON n.code = v.tender_country
"""

CPV_DIVISION_SPEND_SQL = f"""
WITH t AS (
  SELECT tender_id, max({_YEAR}) AS tender_year, max({money_sql('tender_finalPrice_EUR')}) AS final_price,
         max(tender_mainCpv) AS cpv
  FROM tender_rows GROUP BY tender_id)
SELECT CASE WHEN regexp_full_match(cpv, '[0-9]{{8}}') THEN substr(cpv, 1, 2) END AS division,
       tender_year, count(*) AS n_tenders, CAST(sum(final_price) AS DOUBLE) AS amount
FROM t WHERE tender_year IS NOT NULL GROUP BY 1, 2
"""

PRICE_VS_ESTIMATE_SQL = f"""
WITH t AS (
  SELECT tender_id, max(tender_procedureType) AS procedure_type,
         max({money_sql('tender_estimatedPrice_EUR')}) AS estimate,
         max({money_sql('tender_finalPrice_EUR')}) AS final
  FROM tender_rows GROUP BY tender_id)
SELECT procedure_type, count(*) AS n_tenders,
       avg(CAST(final AS DOUBLE) / CAST(estimate AS DOUBLE)) AS mean_ratio,
       CAST(sum(final) AS DOUBLE) / CAST(sum(estimate) AS DOUBLE) AS total_ratio
FROM t WHERE estimate > 0 AND final > 0 GROUP BY procedure_type
"""

AWARD_DECISION_LAG_SQL = f"""
WITH t AS (
  SELECT tender_id, max(tender_country) AS tender_country, max({_YEAR}) AS tender_year,
         max({timestamp_sql('tender_bidDeadline')}) AS deadline,
         max({timestamp_sql('tender_awardDecisionDate')}) AS decision
  FROM tender_rows GROUP BY tender_id),
l AS (
  SELECT tender_country, tender_year,
         CAST(date_diff('day', CAST(deadline AS DATE), CAST(decision AS DATE)) AS INTEGER) AS days
  FROM t WHERE tender_country IS NOT NULL AND tender_year IS NOT NULL
           AND deadline IS NOT NULL AND decision IS NOT NULL)
SELECT tender_country, tender_year, count(*) AS n_tenders, min(days) AS min_days,
       max(days) AS max_days, avg(days) AS mean_days
FROM l GROUP BY tender_country, tender_year
"""


def buyer_spend_once_per_tender(data: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` buying bodies (by name) with the largest spend, each of
    their tenders counted once with its greatest price: the per-tender
    correction of :func:`largest_buyers`."""
    per_tender = greatest_per_key(require(data, "buyer_name"), ["buyer_name", "tender_id"], ["final_price"])
    totals = per_tender.groupBy("buyer_name").agg(
        total().alias("value"), F.count(F.lit(1)).alias("n_tenders")
    )
    return as_double(top_k(totals, "value", n, ["buyer_name", "n_tenders"]), "value")


def buyer_spend_once_per_tender_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` buying bodies (by name) with the largest spend, each of their tenders
    counted once with its greatest price: the per-tender correction of
    :func:`largest_buyers`. Reads the tables in ``folder``."""
    return buyer_spend_once_per_tender(curated_rows(spark, folder))


BUYER_SPEND_ONCE_PER_TENDER_SQL = _DATA + """,
t AS (SELECT buyer_name, tender_id, max(final_price) AS final_price FROM data
      WHERE buyer_name IS NOT NULL GROUP BY buyer_name, tender_id)
SELECT buyer_name, CAST(value AS DOUBLE) AS value, n_tenders FROM (
  SELECT buyer_name, sum(final_price) AS value, count(*) AS n_tenders FROM t GROUP BY buyer_name
  ORDER BY value DESC NULLS LAST, buyer_name ASC NULLS LAST, n_tenders ASC NULLS LAST LIMIT 15)
ORDER BY value DESC NULLS LAST, buyer_name ASC NULLS LAST, n_tenders ASC NULLS LAST
"""


def tender_value_by_size(raw: DataFrame) -> DataFrame:
    """Tenders and spend per tender size class (as written, NULL a group)
    and year, each tender counted once with its greatest size, year and
    price; tenders without a year are dropped."""
    use_utc(raw.sparkSession)
    tenders = greatest_per_key(
        raw.select(
            "tender_id",
            "tender_size",
            parse_year("tender_year").alias("tender_year"),
            parse_money("tender_finalPrice_EUR").alias("final_price"),
        ),
        ["tender_id"],
        ["tender_size", "tender_year", "final_price"],
    )
    out = (
        require(tenders, "tender_year")
        .groupBy("tender_size", "tender_year")
        .agg(F.count(F.lit(1)).alias("n_tenders"), total().alias("amount"))
    )
    return as_double(out, "amount")


def tender_value_by_size_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tenders and spend per tender size class (as written, NULL a group) and year, each
    tender counted once with its greatest size, year and price; tenders without a year
    are dropped. Reads the tables in ``folder``."""
    return tender_value_by_size(tender_rows(spark, folder))


TENDER_VALUE_BY_SIZE_SQL = f"""
WITH t AS (
  SELECT tender_id, max(tender_size) AS tender_size, max({_YEAR}) AS tender_year,
         max({money_sql('tender_finalPrice_EUR')}) AS final_price
  FROM tender_rows GROUP BY tender_id)
SELECT tender_size, tender_year, count(*) AS n_tenders, CAST(sum(final_price) AS DOUBLE) AS amount
FROM t WHERE tender_year IS NOT NULL GROUP BY tender_size, tender_year
"""


def estimate_accuracy_by_buyer(raw: DataFrame, min_tenders: int = 5) -> DataFrame:
    """Per buyer id, how close final prices come to the buyer's estimates.

    Tenders are reduced to one row per (buyer_id, tender_id) with the
    greatest estimate and final price; tenders with both above zero count.
    Buyers with at least ``min_tenders`` such tenders: ``n_tenders``,
    ``median_ratio`` (approximate median of final / estimate),
    ``mean_abs_log_ratio`` (mean of |ln(final / estimate)|, 0 when every
    estimate is exact) and ``total_ratio`` (sum of finals / sum of
    estimates).
    """
    tenders = greatest_per_key(
        require(raw, "buyer_id").select(
            "buyer_id",
            "tender_id",
            parse_money("tender_estimatedPrice_EUR").alias("estimate"),
            parse_money("tender_finalPrice_EUR").alias("final"),
        ),
        ["buyer_id", "tender_id"],
        ["estimate", "final"],
    ).where((F.col("estimate") > 0) & (F.col("final") > 0))
    ratio = F.col("final").cast("double") / F.col("estimate").cast("double")
    return (
        tenders.groupBy("buyer_id")
        .agg(
            F.count(F.lit(1)).alias("n_tenders"),
            F.percentile_approx(ratio, 0.5, 10_000).alias("median_ratio"),
            F.avg(F.abs(F.log(ratio))).alias("mean_abs_log_ratio"),
            (F.sum("final").cast("double") / F.sum("estimate").cast("double")).alias("total_ratio"),
        )
        .where(F.col("n_tenders") >= min_tenders)
    )


def estimate_accuracy_by_buyer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer id, how close final prices come to the buyer's estimates. Reads the tables
    in ``folder``."""
    return estimate_accuracy_by_buyer(tender_rows(spark, folder))
