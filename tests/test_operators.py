import decimal

from pyspark.sql import functions as F

from tenderlake.operators.curate import apply_types, curate
from tenderlake.operators.relational import join_group_totals, require, top_k
from tenderlake.plans import reports, sql
from tenderlake.plans.inputs import curated_rows

# Made-up raw rows covering each parsing rule's odd cases.
ODD = [
    ("2015", "2015-07-21", "yes", "1234.56", "3"),
    ("15", "21.07.2015", "YES", "1,5", "3.0"),
    ("2015-01-01", "2015-07-21T23:30:00-02:00", " yes", " 1.235E+05 ", " 7"),
    ("n/a", None, "no", "NaN", None),
    (None, "0201-03-04", "No", "9.99E17", "x"),
    ("2016", "2016-7-1", None, "123456789.12", "-2"),
]
COLS = ["tender_year", "tender_awardDecisionDate", "tender_isEUFunded", "tender_finalPrice_EUR",
        "tender_awardCriteria_count"]


def _raw(spark):
    rows = [(f"T{i}", *r) for i, r in enumerate(ODD)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["tender_id", *COLS]))
    for c in ["tender_country", "buyer_name", "buyer_buyerType", "buyer_mainActivities",
              "tender_supplyType", "tender_procedureType", "bidder_name"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    return df


def test_parsing_rules(spark):
    got = [tuple(r) for r in curate(_raw(spark)).select(
        "eu_funded", "tender_year", "tender_date", "award_criteria_count", "final_price").collect()]
    import datetime as dt
    D = decimal.Decimal
    assert got == [
        (True, 2015, dt.date(2015, 7, 21), 3, D("1234.56")),
        (None, None, None, None, None),
        (None, 2015, dt.date(2015, 7, 22), 7, D("123500.00")),
        (False, None, None, None, None),
        (None, None, dt.date(201, 3, 4), None, None),
        (None, 2016, dt.date(2016, 7, 1), -2, D("123456789.12")),
    ]


def test_float_money_mode(spark):
    prices = [r.final_price for r in curate(_raw(spark), money="float").collect()]
    assert prices[5] == 123456792.0
    typed = apply_types(_raw(spark), money="float")
    assert dict(typed.dtypes)["tender_finalPrice_EUR"] == "float"


def test_values_by_country_equals_its_join_form(spark, sf01):
    data = curated_rows(spark, sf01)
    direct = reports.values_by_country(data)
    joined = join_group_totals(require(data, "tender_year"), "tender_country")
    via_join = joined.groupBy("tender_year", "tender_country").agg(
        F.sum("final_price").cast("double").alias("amount"))
    assert sorted(map(tuple, direct.collect()), key=str) == sorted(map(tuple, via_join.collect()), key=str)


def test_country_year_ranking_without_null_keys_equals_values_by_country(spark, sf01):
    data = curated_rows(spark, sf01)
    ranked = reports.country_year_ranking(data).where("tender_country IS NOT NULL AND tender_year IS NOT NULL")
    by_country = reports.values_by_country(data)
    a = sorted((r.tender_country, r.tender_year, r.value) for r in ranked.collect())
    b = sorted((r.tender_country, r.tender_year, r.amount) for r in by_country.collect())
    assert a == b


def test_results_do_not_depend_on_partitioning(spark, sf01):
    data = curated_rows(spark, sf01)
    one = reports.top_bidder_years(data.repartition(1)).collect()
    many = reports.top_bidder_years(data.repartition(13, "tender_id")).collect()
    assert one == many


def test_sql_view_equals_dataframe_report(spark, sf01):
    assert sql.largest_suppliers_sql_job(spark, sf01).collect() == reports.largest_suppliers_job(spark, sf01).collect()


def test_top_k_breaks_ties(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), (None, 1.0), ("c", None)], "k string, v double")
    assert [r.k for r in top_k(df, "v", None, ["k"]).collect()] == ["a", "b", None, "c"]


def test_exact_patterns_reject_trailing_line_breaks(spark):
    from tenderlake.functions.parse import cpv_division
    from tenderlake.sources.countries import country_list

    codes = spark.createDataFrame([("AB",), ("AB\n",), ("ab",)], "iso2 string")
    assert {r.iso2: r.well_formed for r in country_list(codes).collect()} == {
        "AB": True, "AB\n": False, "ab": False}
    cpvs = spark.createDataFrame([("45233140",), ("45233140\n",), ("4523314",)], "c string")
    assert [r[0] for r in cpvs.select(cpv_division("c")).collect()] == ["45", None, None]
