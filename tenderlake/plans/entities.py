"""Split the flat export into linked tables, so that each fact is stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.operators.curate import apply_types, declared_sql, money_sql, timestamp_sql
from tenderlake.operators.relational import greatest_per_key, require
from tenderlake.sources.publish import TableTarget, read_table_back, write_table
from tenderlake.sources.storage import work_dir
from tenderlake.sources.tables import tender_rows

LOT, BID = ("tender_id", "lot_row_nr"), ("tender_id", "lot_row_nr", "bid_row_nr")
#: Key, column prefix and further columns of each table.
ENTITIES: dict[str, tuple[tuple[str, ...], str, tuple[str, ...]]] = {
    "tenders": (("tender_id",), "tender_", ("buyer_id",)),
    "buyers": (("buyer_id",), "buyer_", ()),
    "lots": (LOT, "lot_", ()),
    "bids": (BID, "bid_", ()),
    "bidders": (("bidder_id",), "bidder_", ()),
}


def entity_table(typed: DataFrame, name: str) -> DataFrame:
    """One row per key of ``name``, without NULL keys; where rows disagree, the
    greatest value that is not NULL."""
    key, prefix, further = ENTITIES[name]
    columns = [*(c for c in typed.columns if c.startswith(prefix) and c not in key), *further]
    return greatest_per_key(require(typed, *key).select(*key, *columns), key, columns)


def write_entities(raw: DataFrame, target: TableTarget) -> None:
    """Replace the tables tenders, buyers, lots, bids and bidders, and bid_bidders,
    which links bids to their bidders. Each table scans only its own columns."""
    typed = apply_types(raw)
    for name in ENTITIES:
        write_table(entity_table(typed, name), name, target, single_file=False)
    links = require(typed, *BID, "bidder_id").select(*BID, "bidder_id").distinct()
    write_table(links, "bid_bidders", target, single_file=False)


def tender_overview(spark: SparkSession, target: TableTarget) -> DataFrame:
    """Per tender its buyer, country, year and price, counted once, with its lots, bids
    and bidders, all from the linked tables."""
    read = lambda name: read_table_back(spark, name, target)
    count = lambda name, value, alias: read(name).groupBy("tender_id").agg(value.alias(alias))
    tenders = read("tenders").select(
        "tender_id", "buyer_id", "tender_country", F.year("tender_year").alias("tender_year"), F.col("tender_finalPrice_EUR").alias("final_price")
    )
    bidders = read("bid_bidders").select("tender_id", "bidder_id").distinct().groupBy("tender_id").agg(F.count("*").alias("n_bidders"))
    counted = tenders.join(count("lots", F.count("*"), "n_lots"), "tender_id", "left").join(
        count("bids", F.count("*"), "n_bids"), "tender_id", "left"
    )
    return counted.join(bidders, "tender_id", "left").fillna(0, ["n_lots", "n_bids", "n_bidders"])


def entity_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the linked tables of the raw rows in ``folder``; one row per tender."""
    target = TableTarget(kind="path", root=work_dir(spark, "entities"))
    write_entities(tender_rows(spark, folder), target)
    return tender_overview(spark, target)


# Expected-result SQL (DuckDB) over `tender_rows`.
ENTITY_TABLES_SQL = f"""
SELECT tender_id, max(buyer_id) AS buyer_id, max(tender_country) AS tender_country,
       CAST(year(max({timestamp_sql('tender_year')})) AS INTEGER) AS tender_year,
       max({money_sql('tender_finalPrice_EUR')}) AS final_price,
       count(DISTINCT {declared_sql('lot_row_nr')}) AS n_lots,
       count(DISTINCT ({declared_sql('lot_row_nr')}, {declared_sql('bid_row_nr')}))
         FILTER (WHERE {declared_sql('lot_row_nr')} IS NOT NULL AND {declared_sql('bid_row_nr')} IS NOT NULL) AS n_bids,
       count(DISTINCT bidder_id) FILTER (WHERE {declared_sql('lot_row_nr')} IS NOT NULL AND {declared_sql('bid_row_nr')} IS NOT NULL) AS n_bidders
FROM tender_rows WHERE tender_id IS NOT NULL GROUP BY tender_id
"""
