"""The Spark parsing rules agree with the DuckDB expressions used in the
expected-result SQL, on generated messy text."""


import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenderlake.functions.parse import parse_int, parse_money, parse_timestamp
from tenderlake.operators.curate import int_sql, money_sql, timestamp_sql

digits = st.text("0123456789", min_size=1, max_size=8)
money_text = st.one_of(
    st.builds(lambda a, b: f"{a}.{b[:2]}", digits, digits),
    st.builds(lambda a, b: f"{a},{b[:2]}", digits, digits),
    st.builds(lambda a, e: f"{a[:1]}.{a[1:4] or '0'}E{e}", digits, st.sampled_from(["+05", "+17", "-2", "3"])),
    st.builds(lambda s, pad: f"{pad}{s}{pad}", digits, st.sampled_from(["", " ", "  "])),
    st.sampled_from(["NaN", "", " ", "-0.50", "+3", ".5", "5.", "9999999999999999.99", "1e16", "abc"]),
)
int_text = st.one_of(
    digits, st.builds(lambda d: f"-{d}", digits), st.builds(lambda d: f"{d}.0", digits),
    st.builds(lambda d: f" {d} ", digits), st.sampled_from(["", "x", "99999999999", "+7"]),
)
date_text = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1, 2030), st.integers(1, 12), st.integers(1, 28)),
    st.builds(lambda y, m, d, h, o: f"{y:04d}-{m:02d}-{d:02d}T{h:02d}:30:00{o}",
              st.integers(1990, 2030), st.integers(1, 12), st.integers(1, 28), st.integers(0, 23),
              st.sampled_from(["-02:00", "+01:00", "Z"])),
    st.builds(lambda y: f"{y:04d}", st.integers(1000, 2030)),
    st.builds(lambda d, m, y: f"{d:02d}.{m:02d}.{y}", st.integers(1, 28), st.integers(1, 12), st.integers(2000, 2020)),
    st.sampled_from(["15", "n/a", "", "2015-13-01"]),
)


def _duckdb(values, expr_sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute("CREATE TABLE t (i INTEGER, x VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    return [r[0] for r in con.execute(f"SELECT {expr_sql} FROM t ORDER BY i").fetchall()]


def _spark(spark, values, expr):
    df = spark.createDataFrame(list(enumerate(values)), "i int, x string")
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


@settings(max_examples=3, deadline=None)
@given(st.lists(money_text, min_size=50, max_size=200))
def test_money_rule_matches_sql(spark, values):
    assert _spark(spark, values, parse_money(F.col("x"))) == _duckdb(values, money_sql("x"))


@settings(max_examples=3, deadline=None)
@given(st.lists(int_text, min_size=50, max_size=200))
def test_integer_rule_matches_sql(spark, values):
    assert _spark(spark, values, parse_int(F.col("x"))) == _duckdb(values, int_sql("x"))


@settings(max_examples=3, deadline=None)
@given(st.lists(date_text, min_size=50, max_size=200))
def test_timestamp_rule_matches_sql(spark, values):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = _spark(spark, values, F.date_format(parse_timestamp(F.col("x")), "yyyy-MM-dd HH:mm:ss"))
    want = [None if v is None else v.isoformat(sep=" ") for v in _duckdb(values, timestamp_sql("x"))]
    assert got == want
