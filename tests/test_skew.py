"""Results stay exact when one buyer and one bidder hold a third of all rows."""

import os

import pytest
from pyspark.sql import functions as F

from tenderlake.plans import market, reports, spend
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def skewed(spark, sf01, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    raw = spark.read.parquet(f"{sf01}/tender_rows.parquet")
    # Made-up hot rows: copies of real rows (half as many as the table, so a
    # third of the result) re-assigned to one buyer; half of them also to one
    # bidder, so the hot buyer is a hub linked to many bidders.
    hot = (
        raw.sample(fraction=0.5, seed=3)
        .withColumn("buyer_id", F.lit("HOTBUYER"))
        .withColumn("buyer_name", F.lit("Central Purchasing Body"))
        .withColumn("_hot", F.pmod(F.xxhash64("lot_row_nr", "bid_row_nr"), F.lit(2)) == 0)
        .withColumn("bidder_id", F.when(F.col("_hot"), F.lit("HOTBIDDER")).otherwise(F.col("bidder_id")))
        .withColumn("bidder_name", F.when(F.col("_hot"), F.lit("Hot Bidder")).otherwise(F.col("bidder_name")))
        .drop("_hot")
        .withColumn("tender_id", F.concat(F.lit("H"), F.col("tender_id")))
    )
    raw.unionByName(hot).repartition(8).write.parquet(os.path.join(folder, "tender_rows.parquet"))
    spark.read.parquet(f"{sf01}/country_codes.parquet").write.parquet(os.path.join(folder, "country_codes.parquet"))
    return folder


CASES = [
    (reports, "largest_suppliers", True), (reports, "largest_bidders_revenues", False),
    (reports, "top_bidder_years", True), (spend, "largest_buyers", True),
    (spend, "buyer_supplier_pairs", True), (spend, "spend_once_per_tender", False),
    (market, "supplier_concentration", False), (market, "winning_bid_revenue", False),
    (market, "cross_border_awards", False), (market, "supplier_win_rate", False),
]


@pytest.mark.parametrize("module,name,ordered", CASES, ids=[c[1] for c in CASES])
def test_hot_keys_give_exact_results(spark, skewed, module, name, ordered):
    job = getattr(module, f"{name}_job")
    assert_same(job(spark, skewed), skewed, getattr(module, f"{name.upper()}_SQL"), ordered=ordered)
