"""Euro prices for tenders that publish theirs in a national currency only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.functions.parse import parse_money, parse_year
from tenderlake.operators.curate import money_sql, timestamp_sql
from tenderlake.operators.relational import greatest_per_key, require
from tenderlake.session import use_utc
from tenderlake.sources.storage import stored
from tenderlake.sources.tables import tender_rows

#: Accuracy of the approximate ranks that bracket a median.
ACCURACY = 10_000


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, alias: str, accuracy: int = ACCURACY) -> DataFrame:
    """The exact median of ``value`` per group, the mean of the middle two if they are even.

    Groups may be of any size: approximate ranks bracket the middle, values below are
    only counted, and only the few different values within are put in order. NULL values
    are left out, and so are groups with a NULL key.
    """
    values = require(df, *keys, value).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    margin = 4 / accuracy
    ranks = F.percentile_approx(value, [0.5 - margin, 0.5 + margin], F.lit(accuracy))
    brackets = require(df, *keys, value).groupBy(*keys).agg(F.count("*").alias("_all"), ranks.alias("_at"))
    placed = values.join(brackets, list(keys)).where(F.col(value) <= F.col("_at")[1])
    # All values below the bracket become one row, which comes first.
    inside = F.when(F.col(value) >= F.col("_at")[0], F.col(value))
    counted = placed.groupBy(*keys, "_all", inside.alias("_value")).agg(F.sum("_n").alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy(F.col("_value").asc_nulls_first()))
    last = counted.withColumn("_upto", upto)
    first_at = lambda rank: F.min(F.when(F.col("_upto") >= rank, F.col("_value")))
    lower, upper = first_at(F.ceil(F.col("_all") / 2)), first_at(F.floor(F.col("_all") / 2) + 1)
    return last.groupBy(*keys).agg(((lower + upper) / 2).alias(alias))


def fill_euro_prices(raw: DataFrame) -> DataFrame:
    """One row per tender with its price in euro, converted where only a national price is known.

    The rate of a currency and year is the median ratio of the two prices over the tenders
    that publish both, so single wrong prices don't move it. ``origin`` tells where the
    price comes from: ``published``, ``converted`` or ``missing``. Each tender counts once,
    with the greatest value of its rows.
    """
    use_utc(raw.sparkSession)
    tenders = stored(
        greatest_per_key(
            raw.select(
                "tender_id", parse_year("tender_year").alias("tender_year"), F.col("tender_finalPrice_currency").alias("currency"),
                parse_money("tender_finalPrice_EUR").alias("euro"), parse_money("tender_finalPrice").alias("national"),
            ),
            ["tender_id"], ["tender_year", "currency", "euro", "national"],
        ).withColumns({c: F.col(c).cast("double") for c in ("euro", "national")}),
        "tender-prices",
    )
    both = tenders.where("euro > 0 AND national > 0").withColumn("ratio", F.col("euro") / F.col("national"))
    rates = exact_medians(both, ["currency", "tender_year"], "ratio", "rate")
    converted = F.col("national") * F.col("rate")
    origin = F.when(F.col("euro").isNotNull(), "published").when(converted.isNotNull(), "converted").otherwise("missing")
    return tenders.join(rates, ["currency", "tender_year"], "left").select(
        "tender_id", "tender_year", "currency", F.coalesce("euro", converted).alias("final_price"), origin.alias("origin")
    )


def fill_euro_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every tender's price in euro, published or converted at the year's typical rate."""
    return fill_euro_prices(tender_rows(spark, folder))


# Expected-result SQL (DuckDB) over `tender_rows`.
FILL_EURO_PRICES_SQL = f"""
WITH t AS (SELECT tender_id, CAST(max(year({timestamp_sql('tender_year')})) AS INTEGER) AS tender_year,
                  max(tender_finalPrice_currency) AS currency,
                  CAST(max({money_sql('tender_finalPrice_EUR')}) AS DOUBLE) AS euro,
                  CAST(max({money_sql('tender_finalPrice')}) AS DOUBLE) AS national
           FROM tender_rows GROUP BY tender_id),
r AS (SELECT currency, tender_year, median(euro / national) AS rate FROM t
      WHERE euro > 0 AND national > 0 GROUP BY currency, tender_year)
SELECT tender_id, t.tender_year, t.currency, coalesce(euro, national * rate) AS final_price,
       CASE WHEN euro IS NOT NULL THEN 'published' WHEN national * rate IS NOT NULL THEN 'converted' ELSE 'missing' END AS origin
FROM t LEFT JOIN r ON t.currency = r.currency AND t.tender_year = r.tender_year
"""
