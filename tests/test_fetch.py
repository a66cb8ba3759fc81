import os
import zipfile

from tenderlake.sources.archives import fetch_archives
from tenderlake.sources.countries import archive_manifest


def test_fetch_reports_failures_and_is_repeatable(spark, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    # Made-up archive with one small member.
    with zipfile.ZipFile(os.path.join(source, "data-es-csv.zip"), "w") as zf:
        zf.writestr("data-es-2015.csv", "h\nx\n")
    countries = spark.createDataFrame([("ES",), ("ZZ",)], "iso2 string")
    manifest = archive_manifest(countries, f"file://{source}/data-<cc>-csv.zip").unionByName(
        spark.createDataFrame([("qq", "nosuch://host/data-qq-csv.zip", "country_data/qq")],
                              "country string, url string, lake_dir string")
    )
    dest = os.path.join(scratch, "downloads")
    first = {r.country: r for r in fetch_archives(manifest, dest).collect()}
    assert first["es"].ok and first["es"].n_bytes == os.path.getsize(os.path.join(source, "data-es-csv.zip"))
    assert not first["zz"].ok and first["zz"].error
    assert not first["qq"].ok and first["qq"].error
    second = {r.country: (r.ok, r.n_bytes) for r in fetch_archives(manifest, dest).collect()}
    assert second == {c: (r.ok, r.n_bytes) for c, r in first.items()}
    assert sorted(os.listdir(dest)) == ["data-es-csv.zip"]
