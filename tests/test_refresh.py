import datetime as dt
import decimal
import os

import pytest

from tenderlake.operators.curate import curate
from tenderlake.sources.folder_tables import register_folder_tables
from tenderlake.sources.publish import TableTarget, read_table_back, write_table


def test_overwrite_replaces_rows(spark, scratch):
    target = TableTarget(kind="path", root=scratch)
    first = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "bidder_name string, value double")
    second = spark.createDataFrame([("c", 3.0)], "bidder_name string, value double")
    write_table(first, "t", target)
    write_table(second, "t", target)
    assert [tuple(r) for r in read_table_back(spark, "t", target).collect()] == [("c", 3.0)]


def test_catalog_target_overwrites(spark):
    target = TableTarget(kind="catalog")
    df = spark.createDataFrame([("a", 1.0)], "bidder_name string, value double")
    write_table(df, "overwrite_check", target)
    write_table(df, "overwrite_check", target)
    assert read_table_back(spark, "overwrite_check", target).count() == 1


def test_curation_keeps_every_row(spark, odd):
    raw = spark.read.parquet(f"{odd}/tender_rows.parquet")
    assert curate(raw).count() == raw.count()


def test_folder_tables_replace_append_and_report_missing_tables(spark, scratch):
    register_folder_tables(spark)
    target = TableTarget(kind="format", fmt="folder_tables", options={"location": scratch}, database="results", table_option="table")
    rows = spark.createDataFrame([("ä", 1.5, None), (None, None, dt.date(201, 3, 4))], "x string, value double, day date")
    with pytest.raises(Exception, match="there is no table"):
        read_table_back(spark, "t", target)
    for content in (rows, rows.limit(0), rows):
        write_table(content, "t", target)
        back = read_table_back(spark, "t", target)
        assert back.schema == rows.schema and sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, content.collect()), key=str)
    rows.repartition(2).write.format("folder_tables").mode("append").options(location=scratch, table="results.t").save()
    assert read_table_back(spark, "t", target).count() == 4
    with pytest.raises(Exception, match="location"):
        rows.write.format("folder_tables").mode("overwrite").option("table", "t").save()
