import math
from collections import Counter, defaultdict

import pytest

from tenderlake.plans import approximate
from tenderlake.plans.inputs import curated_rows
from tests.oracle import duckdb_rows
from tenderlake.plans.spend import _DATA  # reuse of the curated-rows SQL
from tenderlake.operators.curate import timestamp_sql


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_distinct_bidders_within_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    year = f"CAST(year({timestamp_sql('tender_year')}) AS INTEGER)"
    _, exact = duckdb_rows(path, f"""
        SELECT tender_country, {year} AS y, count(DISTINCT bidder_id) FROM tender_rows
        WHERE tender_country IS NOT NULL AND {year} IS NOT NULL AND bidder_id IS NOT NULL
        GROUP BY 1, 2""")
    want = {(c, y): n for c, y, n in exact}
    got = {(r.tender_country, r.tender_year): r.n_bidders
           for r in approximate.approx_distinct_bidders_job(spark, path).collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        if n <= 100:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_price_quantile_ranks(spark, request, folder):
    path = request.getfixturevalue(folder)
    prices = defaultdict(list)
    for r in curated_rows(spark, path).where("final_price IS NOT NULL").collect():
        prices[r.procedure_type].append(float(r.final_price))
    got = {r.procedure_type: r for r in approximate.approx_price_quantiles_job(spark, path).collect()}
    assert set(got) == set(prices)
    for proc, values in prices.items():
        values.sort()
        n = len(values)
        row = got[proc]
        assert row.n_prices == n
        assert row.p50 <= row.p90 <= row.p99
        for q, v in zip((0.5, 0.9, 0.99), (row.p50, row.p90, row.p99)):
            target = math.ceil(q * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (proc, q)


def test_top_bidders_threshold(spark, sf01):
    names = [r.bidder_name for r in curated_rows(spark, sf01).where("bidder_name IS NOT NULL").collect()]
    counts = Counter(names)
    total = len(names)
    got = {r.bidder_name: r.n_rows for r in approximate.approx_top_bidders_job(spark, sf01).collect()}
    assert got == {k: v for k, v in counts.items() if v >= 0.01 * total}
    assert got


def test_sampled_spend_is_unbiased_and_calibrated(spark, sf01):
    _, exact = duckdb_rows(sf01, _DATA + """
        SELECT tender_country, sum(final_price) FROM data
        WHERE tender_country IS NOT NULL GROUP BY 1 ORDER BY 2 DESC LIMIT 3""")
    truth = {c: float(v) for c, v in exact}
    data = spark.read.parquet(f"{sf01}/tender_rows.parquet").cache()
    estimates, errors = defaultdict(list), defaultdict(list)
    for seed in range(20):
        for r in approximate.sampled_country_spend(data, fraction=0.5, seed=seed).collect():
            if r.tender_country in truth:
                estimates[r.tender_country].append(r.amount_estimate)
                errors[r.tender_country].append((r.ci_high - r.ci_low) / (2 * 1.96))
    for country, value in truth.items():
        values = estimates[country]
        mean = sum(values) / len(values)
        sd = (sum((v - mean) ** 2 for v in values) / (len(values) - 1)) ** 0.5
        # Unbiased: the mean over draws is within 3 standard errors of the truth.
        assert abs(mean - value) <= 3 * sd / len(values) ** 0.5 + 1e-6 * value, country
        # Calibrated: the reported standard error matches the spread of the draws.
        mean_error = sum(errors[country]) / len(errors[country])
        assert 0.5 <= sd / mean_error <= 2.0, country
    again = approximate.sampled_country_spend(data, fraction=0.5, seed=3).collect()
    first = approximate.sampled_country_spend(data, fraction=0.5, seed=3).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))
