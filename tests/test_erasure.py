import os

from tenderlake.plans.erasure import blanked, erase_from_lake, read_lake, write_lake

COLUMNS = ("tender_id", "lot_row_nr", "bidder_id", "bidder_name", "bidder_country", "bidder_city", "source_file")
# Made-up rows: an id with its name, the name alone, a namesake with another id, and no bidder at all.
ROWS = [
    ("t1", "1", "b1", "Acme", "ES", "Vigo", "a.csv"), ("t1", "1", "b1", "Acme", "ES", "Vigo", "a.csv"), ("t2", "1", "b2", "Acme", "LV", "Riga", "a.csv"),
    ("t3", "1", None, "Acme", "ES", None, "b.csv"), ("t4", "1", None, "acme", None, None, "c.csv"), ("t5", None, None, None, None, None, "c.csv"),
]


def _files(lake: str) -> dict[str, set[str]]:
    return {d: set(os.listdir(f"{lake}/{d}")) for d in os.listdir(lake) if "=" in d}


def test_only_files_with_a_hit_change(spark, scratch):
    lake, rows = f"{scratch}/lake", spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in COLUMNS))
    write_lake(rows, lake)
    before = _files(lake)
    bidders = spark.createDataFrame([("b1",), (None,)], "bidder_id string")
    found = {r.source_file: tuple(r)[1:] for r in erase_from_lake(spark, lake, rows.schema, bidders, f"{scratch}/one").collect()}
    assert found == {"a.csv": (3, 2, 1), "b.csv": (1, 1, 0), "c.csv": (2, 0, 1)}
    after = _files(lake)
    assert {d for d in before if before[d] != after[d]} == {"source_file=a.csv", "source_file=b.csv"}
    left = sorted(map(tuple, read_lake(spark, lake, rows.schema).collect()), key=str)
    assert left == sorted([(*r[:2], None, None, None, None, r[6]) if i in (0, 1, 3) else r for i, r in enumerate(ROWS)], key=str)
    again = erase_from_lake(spark, lake, rows.schema, bidders, f"{scratch}/two").collect()
    assert {r.n_erased for r in again} == {0} and _files(lake) == after


def test_a_repeated_run_still_finds_the_names(spark, scratch):
    lake, rows = f"{scratch}/lake", spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in COLUMNS))
    bidders = spark.createDataFrame([("b1",)], "bidder_id string")
    write_lake(rows, lake)
    erase_from_lake(spark, lake, rows.schema, bidders, f"{scratch}/state")
    write_lake(rows.where("source_file = 'b.csv'"), lake)  # as if the run had stopped before this file
    found = {r.source_file: r.n_erased for r in erase_from_lake(spark, lake, rows.schema, bidders, f"{scratch}/state").collect()}
    assert found == {"a.csv": 0, "b.csv": 1, "c.csv": 0}


def test_rows_are_blanked_without_a_shuffle(spark, scratch):
    rows = spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in COLUMNS))
    rows.write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    files = spark.createDataFrame([("a.csv",)], "source_file string")
    erased = spark.createDataFrame([("id b1", True)], "who string, hit boolean")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = blanked(rows, files, erased)
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(str(r.bidder_id) for r in found.collect()) == ["None", "None", "b2"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_the_lake_keeps_every_text_as_it_is(spark, scratch):
    # Made-up texts with characters that file formats like to change.
    texts = ["", None, " a ", 'say "so"', "back\\slash\\", "two\r\nlines\n", "null", "{}", "\u2028\t\x01é😀"]
    rows = [(t, texts[-i], f"{i % 2}.csv") for i, t in enumerate(texts)] + [(None, None, "1.csv")] * 2
    made = spark.createDataFrame(rows, "a string, c string, source_file string")
    write_lake(made, f"{scratch}/lake")
    assert sorted(map(tuple, read_lake(spark, f"{scratch}/lake", made.schema).collect()), key=str) == sorted(rows, key=str)
