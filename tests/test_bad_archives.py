import http.client
import io
import os
import zipfile

import pytest
from pyarrow.fs import LocalFileSystem

from tenderlake.plans.ingest import ingest
from tenderlake.sources.archives import download, expand_archives


def test_ingest_reports_unreadable_archives_and_keeps_older_files(spark, scratch):
    # Made-up archives: one good, one cut short, one that is an error page.
    for cc in ("es", "lv"):
        with zipfile.ZipFile(f"{scratch}/data-{cc}-csv.zip", "w") as zf:
            zf.writestr(f"data-{cc}-2015.csv", "a;b\n1;2\n")
    with open(f"{scratch}/data-lv-csv.zip", "r+b") as fh:
        fh.truncate(40)
    with open(f"{scratch}/data-de-csv.zip", "w") as fh:
        fh.write("<html>temporarily unavailable</html>")
    older = f"{scratch}/lake/country_data/de/data-de-2014.csv"
    os.makedirs(os.path.dirname(older))
    with open(older, "w") as fh:
        fh.write("a;b\n3;4\n")
    rows = [(cc, f"file://{scratch}/data-{cc}-csv.zip") for cc in ("es", "lv", "de")]
    manifest = spark.createDataFrame(rows, "country string, url string")
    found = ingest(manifest, f"{scratch}/downloads", f"{scratch}/lake", f"{scratch}/state").collect()
    assert {r.country: (r.ok, r.n_files) for r in found} == {"es": (True, 1), "lv": (False, None), "de": (False, None)}
    assert os.path.exists(older) and os.path.exists(f"{scratch}/lake/country_data/es/data-es-2015.csv")


def test_a_damaged_member_is_reported_and_the_others_land(spark, scratch):
    # Made-up archives: in one, the packed data of one member is overwritten.
    for cc in ("es", "pt"):
        with zipfile.ZipFile(f"{scratch}/data-{cc}-csv.zip", "w", zipfile.ZIP_DEFLATED) as zf:
            zf.writestr("good.csv", "a;b\n1;2\n")
            zf.writestr("bad.csv", "a;b\n" + "".join(f"{k};{k * k}\n" for k in range(999)))
    with zipfile.ZipFile(f"{scratch}/data-es-csv.zip") as zf:
        start = zf.getinfo("bad.csv").header_offset + 60
    with open(f"{scratch}/data-es-csv.zip", "r+b") as fh:
        fh.seek(start)
        fh.write(b"\xff" * 200)
    rows = [(cc, f"file://{scratch}/data-{cc}-csv.zip") for cc in ("es", "pt")]
    found = ingest(spark.createDataFrame(rows, "country string, url string"), f"{scratch}/downloads", f"{scratch}/lake", f"{scratch}/state")
    assert {r.country: (r.ok, r.n_files) for r in found.collect()} == {"es": (True, 1), "pt": (True, 2)}
    assert os.listdir(f"{scratch}/lake/country_data/es") == ["good.csv"]
    members = spark.read.parquet(f"{scratch}/state/land_status").where("error IS NOT NULL").collect()
    assert [(r.country, r.member) for r in members] == [("es", "bad.csv")]
    counted = expand_archives(spark.createDataFrame([(f"{scratch}/data-es-csv.zip",)], "path string"))
    assert {r.member: r.n_lines for r in counted.collect()} == {"good.csv": 2, "bad.csv": None}


class _Response(io.BytesIO):
    """A made-up response that breaks off or ends early."""

    headers = {"Content-Length": "100"}

    def __init__(self, error: Exception | None) -> None:
        super().__init__(b"PK half")
        self.error = error

    def read(self, size: int = -1) -> bytes:
        data = super().read(size)
        if not data and self.error:
            raise self.error
        return data


@pytest.mark.parametrize("error", [http.client.IncompleteRead(b"x"), ConnectionResetError("reset"), TimeoutError("late"), None])
def test_a_broken_download_is_reported_and_stores_nothing(scratch, error):
    size, message = download("http://host.example/a.zip", LocalFileSystem(), f"{scratch}/a.zip", 1, lambda url, timeout: _Response(error))
    assert size is None and type(error or EOFError()).__name__ in message
    assert os.listdir(scratch) == []
