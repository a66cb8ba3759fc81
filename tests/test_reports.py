import pytest

from tenderlake.plans import reports
from tests.oracle import assert_same

ORDERED = {
    "largest_suppliers", "largest_sectors", "procedures", "largest_tender",
    "country_year_ranking", "top_bidder_years", "top_named_bidder_years",
}
NAMES = [
    "largest_suppliers", "largest_sectors", "procedures", "values_by_country",
    "largest_tender", "largest_bidders_revenues", "country_year_ranking",
    "top_bidder_years", "top_named_bidder_years",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_report_matches_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    job = getattr(reports, f"{name}_job")
    sql = getattr(reports, f"{name.upper()}_SQL")
    n = assert_same(job(spark, path), path, sql, ordered=name in ORDERED)
    assert n > 0
