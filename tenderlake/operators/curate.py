"""Typing raw export rows and reducing them to the curated table.

Both steps are single projections of native expressions: Catalyst prunes
every column a report does not read, down to the Parquet or CSV scan, and
one raw row always gives one output row (nothing is filtered or
deduplicated here).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.columns import declared_type
from tenderlake.functions.parse import (
    parse_date,
    parse_declared,
    parse_int,
    parse_money,
    parse_money_float,
    parse_year,
    yes_no,
)
from tenderlake.session import use_utc


#: The raw columns that the curated ones are made of.
CURATED_FROM = (
    "tender_id", "tender_isEUFunded", "tender_year", "tender_awardDecisionDate", "tender_country", "buyer_name", "buyer_buyerType",
    "buyer_mainActivities", "tender_supplyType", "tender_procedureType", "tender_awardCriteria_count", "bidder_name", "tender_finalPrice_EUR",
)


def apply_types(raw: DataFrame, money: str = "decimal") -> DataFrame:
    """Give every export column its declared type, keeping every row.

    Timestamps, money and counts are parsed with the rules in
    :mod:`tenderlake.functions.parse`; unparsable text becomes NULL. Columns
    that are not export columns (such as ``source_file``) stay text.
    """
    use_utc(raw.sparkSession)
    return raw.select(
        *[parse_declared(F.col(c), declared_type(c), money).alias(c) for c in raw.columns]
    )


def curated_columns(money: str = "decimal") -> list[Column]:
    """The 13 curated columns as expressions over raw export text; ``money``
    is ``"decimal"`` (exact cents, the default) or ``"float"``."""
    price = parse_money_float if money == "float" else parse_money
    return [
        F.col("tender_id"),
        yes_no("tender_isEUFunded").alias("eu_funded"),
        parse_year("tender_year").alias("tender_year"),
        parse_date("tender_awardDecisionDate").alias("tender_date"),
        F.col("tender_country"),
        F.col("buyer_name"),
        F.col("buyer_buyerType").alias("buyer_type"),
        F.col("buyer_mainActivities").alias("buyers_activities"),
        F.col("tender_supplyType").alias("purchase_type"),
        F.col("tender_procedureType").alias("procedure_type"),
        parse_int("tender_awardCriteria_count").alias("award_criteria_count"),
        F.col("bidder_name"),
        price("tender_finalPrice_EUR").alias("final_price"),
    ]


def curate(raw: DataFrame, keep: tuple[str, ...] = (), money: str = "decimal") -> DataFrame:
    """Reduce raw export rows to the curated table, one row per raw row.

    ``tender_year`` is the year of the raw year text (not of the award
    date), ``tender_date`` the UTC day of the award decision, ``eu_funded``
    exactly ``yes``/``no``, and ``final_price`` the euro price in exact
    cents. Text columns pass through unchanged. ``keep`` names raw columns
    to carry in front, such as ``source_file``.
    """
    use_utc(raw.sparkSession)
    return raw.select(*[F.col(c) for c in keep], *curated_columns(money))


# Expected-result SQL (DuckDB) for the parsing rules, used by the tests to check
# the Spark expressions. DuckDB reads neither a bare year nor `3.0` the way
# the rules want, hence the explicit patterns.
def timestamp_sql(col: str) -> str:
    """DuckDB expression: export timestamp text as a UTC timestamp."""
    return (
        f"(CASE WHEN regexp_matches({col}, "
        r"'[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?\s*(Z|[+-][0-9]{2}(:?[0-9]{2})?)\s*$') "
        f"THEN timezone('UTC', TRY_CAST({col} AS TIMESTAMPTZ)) "
        f"ELSE TRY_CAST(CASE WHEN regexp_full_match({col}, '\\s*[0-9]{{4}}\\s*') "
        f"THEN trim({col}) || '-01-01' ELSE {col} END AS TIMESTAMP) END)"
    )


def int_sql(col: str) -> str:
    """DuckDB expression: plain integer text as INTEGER."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '\\s*[+-]?[0-9]+\\s*') "
        f"THEN TRY_CAST({col} AS INTEGER) END)"
    )


def money_sql(col: str) -> str:
    """DuckDB expression: money text as DECIMAL(18,2), NULL from 10^16 on.

    DuckDB's cast accepts some exponent forms of 10^16 into DECIMAL(18,2),
    so the bound is checked on a wider decimal first.
    """
    wide = f"TRY_CAST(trim({col}) AS DECIMAL(38,2))"
    return f"(CASE WHEN abs({wide}) < 10000000000000000 THEN CAST({wide} AS DECIMAL(18,2)) END)"


def declared_sql(col: str) -> str:
    """DuckDB expression for one export column under its declared type."""
    t = declared_type(col)
    if t == "timestamp":
        return timestamp_sql(col)
    if t == "int":
        return int_sql(col)
    if t.startswith("decimal"):
        return money_sql(col)
    return col


def curated_rows_sql(keep: tuple[str, ...] = ()) -> str:
    """The curated rows of `tender_rows` as DuckDB SQL, ``keep`` columns first."""
    carried = "".join(f"{c}, " for c in keep)
    return f"""
SELECT {carried}
  tender_id,
  CASE tender_isEUFunded WHEN 'yes' THEN TRUE WHEN 'no' THEN FALSE END AS eu_funded,
  CAST(year({timestamp_sql('tender_year')}) AS INTEGER) AS tender_year,
  CAST({timestamp_sql('tender_awardDecisionDate')} AS DATE) AS tender_date,
  tender_country,
  buyer_name,
  buyer_buyerType AS buyer_type,
  buyer_mainActivities AS buyers_activities,
  tender_supplyType AS purchase_type,
  tender_procedureType AS procedure_type,
  {int_sql('tender_awardCriteria_count')} AS award_criteria_count,
  bidder_name,
  {money_sql('tender_finalPrice_EUR')} AS final_price
FROM tender_rows
"""


CURATED_ROWS_SQL = curated_rows_sql()
