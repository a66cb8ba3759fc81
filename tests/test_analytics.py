import pytest

from tenderlake.plans import bidding, entities, fetches, market, prices, quality, spend
from tenderlake.sources import countries
from tests.oracle import assert_same

CASES = [
    (spend, "spend_once_per_tender"), (spend, "activity_split_spend"), (spend, "eu_funded_share"),
    (spend, "spend_by_buyer_type"), (spend, "purchase_type_by_year"),
    (spend, "award_criteria_profile"), (spend, "largest_buyers"), (spend, "buyer_supplier_pairs"),
    (spend, "largest_tender_per_country"), (spend, "country_growth"),
    (spend, "cumulative_bidder_revenue"), (spend, "bidder_rank_by_year"),
    (spend, "country_spend_named"), (spend, "cpv_division_spend"), (spend, "price_vs_estimate"),
    (spend, "award_decision_lag"),
    (market, "single_bid_share"), (market, "bids_per_lot_by_procedure"),
    (market, "lots_per_tender_profile"), (market, "framework_share"),
    (market, "supplier_concentration"), (market, "cross_border_awards"),
    (market, "procedure_mix_by_country"), (market, "winning_bid_revenue"),
    (market, "new_supplier_entry"), (market, "repeat_buyer_supplier"), (market, "currency_mix"),
    (market, "supplier_win_rate"), (market, "consortium_share"), (market, "division_single_bid_share"),
    (spend, "buyer_spend_once_per_tender"), (market, "award_concentration_by_division"),
    (market, "repeat_single_bid_buyers"), (spend, "tender_value_by_size"),
    (market, "bid_discount_by_procedure"), (market, "new_supplier_share_by_buyer"),
    (quality, "raw_quality_profile"), (quality, "quarantine_bad_rows"),
    (quality, "duplicate_raw_rows"), (quality, "flag_value_profile"),
    (quality, "bidder_name_variants"), (quality, "late_rows_by_file"),
    (fetches, "fetch_status_latest"), (fetches, "fetch_history_summary"),
    (fetches, "resume_interrupted_run"), (fetches, "lake_completeness"), (entities, "entity_tables"),
    (bidding, "rival_bidder_pairs"), (bidding, "expected_retenders"),
    (bidding, "bidder_track_record"), (bidding, "lot_split_avoidance"), (prices, "fill_euro_prices"),
    (countries, "country_list"), (countries, "archive_manifest"),
]
ORDERED = {"largest_buyers", "buyer_supplier_pairs", "buyer_spend_once_per_tender"}


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, module, name, folder):
    path = request.getfixturevalue(folder)
    job = getattr(module, f"{name}_job")
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same(job(spark, path), path, sql, ordered=name in ORDERED)


def test_quarantine_writes_reasons_and_keeps_clean_rows(spark, odd, scratch):
    import os

    from tenderlake.plans.quality import route_bad_rows

    raw = spark.read.parquet(f"{odd}/tender_rows.parquet")
    path = os.path.join(scratch, "quarantine")
    clean = route_bad_rows(raw, path)
    bad = spark.read.parquet(path)
    assert clean.count() + bad.count() == raw.count()
    assert bad.where("size(bad_columns) = 0").count() == 0


def test_estimate_accuracy_by_buyer_matches_python(spark, sf01):
    import math
    from collections import defaultdict

    from tenderlake.plans.spend import estimate_accuracy_by_buyer_job
    from tests.oracle import duckdb_rows
    from tenderlake.operators.curate import money_sql

    _, rows = duckdb_rows(sf01, f"""
        SELECT buyer_id, tender_id, max({money_sql('tender_estimatedPrice_EUR')}),
               max({money_sql('tender_finalPrice_EUR')})
        FROM tender_rows WHERE buyer_id IS NOT NULL GROUP BY buyer_id, tender_id""")
    per_buyer = defaultdict(list)
    for buyer, _, est, fin in rows:
        if est is not None and fin is not None and est > 0 and fin > 0:
            per_buyer[buyer].append((float(est), float(fin)))
    got = {r.buyer_id: r for r in estimate_accuracy_by_buyer_job(spark, sf01).collect()}
    want = {b: v for b, v in per_buyer.items() if len(v) >= 5}
    assert set(got) == set(want) and want
    for b, pairs in want.items():
        ratios = sorted(f / e for e, f in pairs)
        row = got[b]
        assert row.n_tenders == len(pairs)
        assert abs(row.mean_abs_log_ratio - sum(abs(math.log(r)) for r in ratios) / len(ratios)) < 1e-9
        assert abs(row.total_ratio - sum(f for _, f in pairs) / sum(e for e, _ in pairs)) < 1e-9
        rank = sum(1 for r in ratios if r <= row.median_ratio)
        assert abs(rank - math.ceil(0.5 * len(ratios))) <= max(1, 0.01 * len(ratios))


def test_only_rows_with_equal_hashes_are_compared_whole(spark):
    # Made-up rows: one pair of copies, and rows that differ in where a value is missing.
    names = [*quality.ROW_ID, "more"]
    rows = [("f", "t", "1", "1", "1", "x")] * 2 + [("f", "t", None, "1", "1", "x"), ("f", "t", "1", None, "1", "x")]
    found = quality.duplicate_raw_rows(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)))
    assert [tuple(r) for r in found.collect()] == [("f", "t", "1", "1", "1", 2)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
