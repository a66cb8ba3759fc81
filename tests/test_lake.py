import os
import random
import zipfile

import pytest
from tenderlake.sources.archives import expand_archives, safe_member_path
from tenderlake.sources.lake import lake_file_selection, parse_members


def test_records_follow_quotes_across_chunks(spark, monkeypatch):
    import tenderlake.sources.lake as lake

    monkeypatch.setattr(lake, "CHUNK_LINES", 2)
    # Made-up member: a quoted field spans three lines and crosses chunk borders.
    text = ['h', 'a;"x', 'y;y', 'z";b', 'c;d;"e;""f"""', '', 'g']
    rows = [("data-xx-csv.zip", "m.csv", i + 1, t) for i, t in enumerate(text)]
    df = spark.createDataFrame(rows, "archive string, member string, line_nr int, line string")
    got = sorted((r.line_nr, r.n_fields) for r in lake.parse_members(df).collect())
    assert got == [(2, 3), (5, 3), (7, 1)]


def test_lake_file_selection(spark):
    listing = spark.createDataFrame(
        [("country_data/es/a.csv", 3), ("country_data/es/older/b.csv", 2),
         ("country_data/es/readme-x.txt", 1), ("country_data/es/c.CSV", 1), ("other/d.csv", 1)],
        "path string, n_lines bigint",
    )
    got = {r.path: r.selected for r in lake_file_selection(listing).collect()}
    assert got == {"country_data/es/a.csv": True, "country_data/es/older/b.csv": True,
                   "country_data/es/readme-x.txt": False, "country_data/es/c.CSV": False,
                   "other/d.csv": False}


def test_member_names_cannot_escape():
    assert safe_member_path("older/a.csv") == "older/a.csv"
    assert safe_member_path("../evil.csv") is None
    assert safe_member_path("/etc/passwd") is None
    assert safe_member_path("a/../../b") is None


def test_expand_counts_lines_and_bytes(spark, scratch):
    path = os.path.join(scratch, "data-zz-csv.zip")
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("a.csv", "h\nx\n")
        zf.writestr("sub/b.csv", "h\nno newline at end")
        zf.writestr("empty.csv", "")
        zf.writestr("../escape.csv", "x\n")
    archives = spark.createDataFrame([(path,)], "path string")
    lake = os.path.join(scratch, "lake")
    rows = {r.member: r for r in expand_archives(archives, lake=lake).collect()}
    assert (rows["a.csv"].n_lines, rows["a.csv"].n_bytes) == (2, 4)
    assert (rows["sub/b.csv"].n_lines, rows["sub/b.csv"].n_bytes) == (2, 19)
    assert (rows["empty.csv"].n_lines, rows["empty.csv"].n_bytes) == (0, 0)
    assert rows["../escape.csv"].error is not None
    with open(os.path.join(lake, "country_data", "zz", "sub", "b.csv"), "rb") as fh:
        assert fh.read() == b"h\nno newline at end"
    assert not os.path.exists(os.path.join(lake, "country_data", "escape.csv"))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_header_check_matches_sql(spark, request, folder):
    from tenderlake.sources import lake
    from tests.oracle import assert_same

    path = request.getfixturevalue(folder)
    assert_same(lake.header_check_job(spark, path), path, lake.HEADER_CHECK_SQL)


def test_listing_uses_index_and_recounts_changed_files(spark, scratch):
    from tenderlake.plans.ingest import land
    from tenderlake.sources.lake import lake_listing

    path = os.path.join(scratch, "data-yy-csv.zip")
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("a.csv", "h\nx\ny\n")
        zf.writestr("b.csv", "h\n")
    lake = os.path.join(scratch, "lake")
    land(spark.createDataFrame([(path,)], "path string"), lake, os.path.join(scratch, "status"))
    assert os.path.isdir(os.path.join(lake, "_index"))
    listed = {r.path: r.n_lines for r in lake_listing(spark, lake).collect()}
    assert listed == {"country_data/yy/a.csv": 3, "country_data/yy/b.csv": 1}
    # Made-up change after landing: the index no longer matches the file.
    with open(os.path.join(lake, "country_data", "yy", "b.csv"), "a") as fh:
        fh.write("z\nw\n")
    listed = {r.path: r.n_lines for r in lake_listing(spark, lake).collect()}
    assert listed == {"country_data/yy/a.csv": 3, "country_data/yy/b.csv": 3}
