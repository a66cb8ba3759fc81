"""The nine spending reports over the curated table.

Six are published as warehouse tables on every refresh (largest suppliers,
largest sectors, procedures, values by country, largest tender, largest
bidders' revenues); three more rank countries and bidders by year.

Totals are row-level: a tender's price repeats on each of its rows (one per
lot, bid and bidder), so a tender with three rows counts three times and
every listed bidder is credited the whole price. That is how the published
tables are defined; :mod:`tenderlake.plans.spend` has per-tender
corrections. Sums are exact decimals, ranked exactly, and cast to double
only in the output. Every ordering is made deterministic by breaking ties on
the remaining output columns, ascending, NULLs last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tenderlake.operators.curate import CURATED_ROWS_SQL
from tenderlake.operators.relational import (
    as_double,
    keep_top_groups,
    require,
    top_k,
    total,
    total_by,
)
from tenderlake.plans.inputs import curated_rows
from tenderlake.sources.storage import stored


def largest_suppliers(data: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` bidders with the largest total awarded value (named bidders only)."""
    totals = total_by(require(data, "bidder_name"), ["bidder_name"], "value")
    return as_double(top_k(totals, "value", n, ["bidder_name"]), "value")


def largest_sectors(data: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` buyer activity strings with the largest spend.

    The comma-joined activity list is one key as written, so
    ``HEALTH,EDUCATION`` and ``HEALTH`` are separate groups.
    """
    totals = total_by(require(data, "buyers_activities"), ["buyers_activities"], "value")
    return as_double(top_k(totals, "value", n, ["buyers_activities"]), "value")


def procedures(data: DataFrame, n: int = 12) -> DataFrame:
    """Spend by procedure type, the ``n`` largest; NULL procedure is a group."""
    totals = total_by(data, ["procedure_type"], "amount")
    return as_double(top_k(totals, "amount", n, ["procedure_type"]), "amount")


def values_by_country(data: DataFrame) -> DataFrame:
    """Spend per tender year and country, every group with a known year and
    country; a group whose prices are all NULL keeps a NULL total."""
    totals = total_by(
        require(data, "tender_year", "tender_country"),
        ["tender_year", "tender_country"],
        "amount",
    )
    return as_double(totals, "amount")


LARGEST_TENDER_COLUMNS = (
    "tender_date", "tender_year", "buyer_name", "buyers_activities", "bidder_name", "final_price",
)


def largest_tender(data: DataFrame, n: int = 1) -> DataFrame:
    """The curated row with the highest final price (no filter, no grouping)."""
    rows = data.select(*LARGEST_TENDER_COLUMNS)
    return as_double(top_k(rows, "final_price", n, LARGEST_TENDER_COLUMNS[:-1]), "final_price")


def largest_bidders_revenues(data: DataFrame, n: int = 15) -> DataFrame:
    """Yearly revenue of the ``n`` largest bidders.

    Bidders are ranked over every row, the NULL bidder included; rows of the
    chosen named bidders are then kept, so a chosen NULL group leaves its
    place empty. Rows without a year or a price are dropped before the
    yearly totals.
    """
    kept = keep_top_groups(data, "bidder_name", n)
    totals = total_by(
        require(kept, "tender_year", "final_price"), ["tender_year", "bidder_name"], "amount"
    )
    return as_double(totals, "amount")


def country_year_ranking(data: DataFrame) -> DataFrame:
    """Every (country, year) group by total spend, largest first; NULL keys kept."""
    totals = total_by(data, ["tender_country", "tender_year"], "value")
    return as_double(top_k(totals, "value", None, ["tender_country", "tender_year"]), "value")


def top_bidder_years(data: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` largest (bidder, year) pairs over all rows; NULL keys kept."""
    totals = total_by(data, ["bidder_name", "tender_year"], "revenue")
    return as_double(top_k(totals, "revenue", n, ["bidder_name", "tender_year"]), "revenue")


def top_named_bidder_years(data: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` largest pairs of named bidder and known year."""
    totals = total_by(
        require(data, "bidder_name", "tender_year"), ["bidder_name", "tender_year"], "revenue"
    )
    ranked = top_k(totals, "revenue", n, ["bidder_name", "tender_year"])
    return as_double(ranked.select("revenue", "bidder_name", "tender_year"), "revenue")


# What the published reports add prices up by: one scan gives all these totals.
_TOTALS = (("bidder_name", "tender_year"), ("buyers_activities",), ("procedure_type",), ("tender_year", "tender_country"))


def published_reports(data: DataFrame) -> dict[str, DataFrame]:
    """The six reports published on every refresh, by table name, from one scan of ``data``.

    The scan adds prices up by each set of keys that a report needs and notes the
    largest row on the way. The totals are stored, and the reports are made from
    them: a sum of totals is the sum of the rows behind them.
    """
    keys = list(dict.fromkeys(k for group in _TOTALS for k in group))
    ties = [f(F.col(c)) for c in LARGEST_TENDER_COLUMNS[:-1] for f in (F.isnull, lambda x: x)]
    order = F.struct(F.isnull("final_price"), -F.col("final_price"), *ties)
    seen = Observation()
    rows = data.observe(seen, F.min_by(F.struct(*LARGEST_TENDER_COLUMNS), order).alias("largest"))
    totals = rows.groupingSets(_TOTALS, *keys).agg(F.grouping_id().alias("keys"), total().alias("final_price"))
    totals = stored(totals, "totals")

    def by(*group: str) -> DataFrame:
        left_out = sum(1 << k for k, key in enumerate(reversed(keys)) if key not in group)
        return totals.where(F.col("keys") == left_out).select(*group, "final_price")

    # Nothing is noted of a table without rows.
    largest = [] if totals.isEmpty() else [seen.get["largest"]]
    rows_of_largest = data.sparkSession.createDataFrame(largest, data.select(*LARGEST_TENDER_COLUMNS).schema)
    per_bidder, per_sector, per_procedure, per_country = (by(*group) for group in _TOTALS)
    return {
        "largest_suppliers": largest_suppliers(per_bidder),
        "largest_sectors": largest_sectors(per_sector),
        "procedures": procedures(per_procedure),
        "values_by_country": values_by_country(per_country),
        "largest_tender": as_double(rows_of_largest, "final_price"),
        "largest_bidders_revenues": largest_bidders_revenues(per_bidder),
    }


def largest_suppliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` bidders with the largest total awarded value (named bidders only). Reads
    the tables in ``folder``."""
    return largest_suppliers(curated_rows(spark, folder))


def largest_sectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` buyer activity strings with the largest spend. Reads the tables in
    ``folder``."""
    return largest_sectors(curated_rows(spark, folder))


def procedures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spend by procedure type, the ``n`` largest; NULL procedure is a group. Reads the
    tables in ``folder``."""
    return procedures(curated_rows(spark, folder))


def values_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per tender year and country, every group with a known year and country; a
    group whose prices are all NULL keeps a NULL total. Reads the tables in ``folder``."""
    return values_by_country(curated_rows(spark, folder))


def largest_tender_job(spark: SparkSession, folder: str) -> DataFrame:
    """The curated row with the highest final price (no filter, no grouping). Reads the
    tables in ``folder``."""
    return largest_tender(curated_rows(spark, folder))


def largest_bidders_revenues_job(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue of the 15 largest bidders. Reads the tables in ``folder``."""
    return largest_bidders_revenues(curated_rows(spark, folder))


def country_year_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every (country, year) group by total spend, largest first; NULL keys kept. Reads the
    tables in ``folder``."""
    return country_year_ranking(curated_rows(spark, folder))


def top_bidder_years_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` largest (bidder, year) pairs over all rows; NULL keys kept. Reads the
    tables in ``folder``."""
    return top_bidder_years(curated_rows(spark, folder))


def top_named_bidder_years_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` largest pairs of named bidder and known year. Reads the tables in
    ``folder``."""
    return top_named_bidder_years(curated_rows(spark, folder))


# Expected-result SQL (DuckDB) for each report over the `tender_rows` table.
_DATA = f"WITH data AS ({CURATED_ROWS_SQL})\n"

LARGEST_SUPPLIERS_SQL = _DATA + """
SELECT bidder_name, CAST(value AS DOUBLE) AS value FROM (
  SELECT bidder_name, sum(final_price) AS value FROM data
  WHERE bidder_name IS NOT NULL GROUP BY bidder_name
  ORDER BY value DESC NULLS LAST, bidder_name ASC NULLS LAST LIMIT 15)
ORDER BY value DESC NULLS LAST, bidder_name ASC NULLS LAST
"""

LARGEST_SECTORS_SQL = _DATA + """
SELECT buyers_activities, CAST(value AS DOUBLE) AS value FROM (
  SELECT buyers_activities, sum(final_price) AS value FROM data
  WHERE buyers_activities IS NOT NULL GROUP BY buyers_activities
  ORDER BY value DESC NULLS LAST, buyers_activities ASC NULLS LAST LIMIT 25)
ORDER BY value DESC NULLS LAST, buyers_activities ASC NULLS LAST
"""

PROCEDURES_SQL = _DATA + """
SELECT procedure_type, CAST(amount AS DOUBLE) AS amount FROM (
  SELECT procedure_type, sum(final_price) AS amount FROM data GROUP BY procedure_type
  ORDER BY amount DESC NULLS LAST, procedure_type ASC NULLS LAST LIMIT 12)
ORDER BY amount DESC NULLS LAST, procedure_type ASC NULLS LAST
"""

VALUES_BY_COUNTRY_SQL = _DATA + """
SELECT tender_year, tender_country, CAST(sum(final_price) AS DOUBLE) AS amount
FROM data WHERE tender_year IS NOT NULL AND tender_country IS NOT NULL
GROUP BY tender_year, tender_country
"""

LARGEST_TENDER_SQL = _DATA + """
SELECT tender_date, tender_year, buyer_name, buyers_activities, bidder_name,
       CAST(final_price AS DOUBLE) AS final_price
FROM data
ORDER BY data.final_price DESC NULLS LAST, tender_date ASC NULLS LAST, tender_year ASC NULLS LAST,
         buyer_name ASC NULLS LAST, buyers_activities ASC NULLS LAST, bidder_name ASC NULLS LAST
LIMIT 1
"""

LARGEST_BIDDERS_REVENUES_SQL = _DATA + """,
ranked AS (
  SELECT bidder_name, sum(final_price) AS amount FROM data GROUP BY bidder_name
  ORDER BY amount DESC NULLS LAST, bidder_name ASC NULLS LAST LIMIT 15)
SELECT d.tender_year, d.bidder_name, CAST(sum(d.final_price) AS DOUBLE) AS amount
FROM data d JOIN ranked r ON r.bidder_name = d.bidder_name
WHERE d.tender_year IS NOT NULL AND d.final_price IS NOT NULL
GROUP BY d.tender_year, d.bidder_name
"""

COUNTRY_YEAR_RANKING_SQL = _DATA + """
SELECT tender_country, tender_year, CAST(value AS DOUBLE) AS value FROM (
  SELECT tender_country, tender_year, sum(final_price) AS value FROM data
  GROUP BY tender_country, tender_year)
ORDER BY value DESC NULLS LAST, tender_country ASC NULLS LAST, tender_year ASC NULLS LAST
"""

TOP_BIDDER_YEARS_SQL = _DATA + """
SELECT bidder_name, tender_year, CAST(revenue AS DOUBLE) AS revenue FROM (
  SELECT bidder_name, tender_year, sum(final_price) AS revenue FROM data
  GROUP BY bidder_name, tender_year
  ORDER BY revenue DESC NULLS LAST, bidder_name ASC NULLS LAST, tender_year ASC NULLS LAST
  LIMIT 15)
ORDER BY revenue DESC NULLS LAST, bidder_name ASC NULLS LAST, tender_year ASC NULLS LAST
"""

TOP_NAMED_BIDDER_YEARS_SQL = _DATA + """
SELECT CAST(revenue AS DOUBLE) AS revenue, bidder_name, tender_year FROM (
  SELECT bidder_name, tender_year, sum(final_price) AS revenue FROM data
  WHERE bidder_name IS NOT NULL AND tender_year IS NOT NULL
  GROUP BY bidder_name, tender_year
  ORDER BY revenue DESC NULLS LAST, bidder_name ASC NULLS LAST, tender_year ASC NULLS LAST
  LIMIT 50)
ORDER BY revenue DESC NULLS LAST, bidder_name ASC NULLS LAST, tender_year ASC NULLS LAST
"""

