"""Physical-plan properties the reports rely on at scale."""

import pytest

from tenderlake.plans import market, reports, spend


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    reports.largest_suppliers_job, reports.largest_sectors_job, reports.procedures_job,
    reports.values_by_country_job, reports.largest_tender_job, reports.largest_bidders_revenues_job,
    reports.country_year_ranking_job, reports.top_bidder_years_job, reports.top_named_bidder_years_job,
    spend.spend_once_per_tender_job, market.supplier_concentration_job,
])
def test_no_python_in_reports(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(reports.largest_suppliers_job(spark, sf001))
    assert "ReadSchema: struct<tender_finalPrice_EUR:string,bidder_name:string>" in plan
    assert "PushedFilters: [IsNotNull(bidder_name)]" in plan
    assert "TakeOrderedAndProject" in plan
    assert "partial_sum" in plan


def test_top_bidders_are_broadcast_into_a_semi_join(spark, sf001):
    plan = _plan(reports.largest_bidders_revenues_job(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf001):
    df = spend.bidder_rank_by_year_job(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)
