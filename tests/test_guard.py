from pyspark.sql import functions as F

from tenderlake.plans.guard import checked_runs, current_reports, guarded_publish
from tenderlake.plans.inputs import curated_rows
from tenderlake.sources.publish import read_table_back


def test_tables_stay_when_a_country_is_lost(spark, sf001, scratch):
    data = curated_rows(spark, sf001)
    country = data.where("tender_country IS NOT NULL").groupBy("tender_country").count().orderBy(F.desc("count")).first().tender_country
    total = lambda: read_table_back(spark, "procedures", current_reports(spark, scratch)).agg(F.sum("amount")).first()[0]
    assert current_reports(spark, scratch) is None
    assert guarded_publish(data, scratch, 1)
    published = total()
    assert not guarded_publish(data.where(F.col("tender_country") != country), scratch, 2)
    assert total() == published
    assert not guarded_publish(data.limit(0), scratch, 3)
    assert guarded_publish(data.unionAll(data), scratch, 4)
    assert abs(total() / published - 2) < 1e-9
    assert not guarded_publish(data, scratch, 2)  # decided before
    assert {(r.run, r.published) for r in checked_runs(spark, scratch).collect()} == {(1, True), (2, False), (3, False), (4, True)}


def test_an_empty_first_run_is_published(spark, sf001, scratch):
    assert guarded_publish(curated_rows(spark, sf001).limit(0), scratch, 1)
    assert read_table_back(spark, "procedures", current_reports(spark, scratch)).count() == 0
