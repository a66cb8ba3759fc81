"""WARC archives: exact round trips on small made-up pages."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tenderlake.llm import web_archive
from tenderlake.llm.web_archive import build_index, find_captures, read_captures, url_key, write_archives

SCHEMA = "page_id long, url string, html string, key string, file string"
COPY = "<p>the same page é</p>" * 9


def made_up_pages() -> list[tuple]:
    """Invented pages with copies, NULLs, repeated rows and URLs, a line break in a URL, and a very long page."""
    pages = [(k, f"https://h{k % 7}.example.org/p{k}?q=1#top", f"<p>{k}</p>" * (k % 40), "x", None) for k in range(150)]
    pages += [(200 + k, "http://hot.example.org/", COPY, None, "y") for k in range(40)]
    pages += [(300, None, COPY, None, None), (301, None, None, None, None), (302, "", "", "", ""), (303, "a\nb", "short", "", "")]
    return [*pages, pages[3], pages[150], pages[170], (None, "http://n.org", COPY, "", ""), (304, "ü.org/ü", "long " * 500_000, "", "")]


def expected(pages: list[tuple]) -> Counter:
    payloads = [(p[0], (p[2] or "").encode()) for p in pages]
    first = {}
    for number, payload in payloads:
        if number is not None and len(payload) >= 100:
            first[payload] = min(number, first.get(payload, number))
    refers = [None if first.get(p) == n else first.get(p) for n, p in payloads]
    return Counter((n, len(p), sha256(p).hexdigest(), "response" if r is None else "revisit", r) for (n, p), r in zip(payloads, refers))


FACTS = ["id", "payload_bytes", "digest", "kind", "refers_to"]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archive"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(web_archive, "BLOCK", 7)
        build_index(write_archives(spark.createDataFrame(made_up_pages(), SCHEMA).repartition(3), folder), folder)
    return folder


def test_pages_come_back_by_url(spark, archive):
    pages = made_up_pages()
    keys = spark.createDataFrame(pages, SCHEMA).select(url_key(F.col("url")).alias("key"))
    records = read_captures(find_captures(keys, archive), archive)
    assert Counter(map(tuple, records.select(FACTS).collect())) == expected(pages)
    texts = {r.id: bytes(r.payload).decode() for r in records.where("kind = 'response'").collect()}
    assert all(texts[p[0]] == (p[2] or "") for p in pages if p[0] in texts)


def test_one_url_gives_all_its_captures(spark, archive):
    keys = spark.createDataFrame([("org,example,hot)/",), ("org,example,hot)/",), ("org,example,unknown)/",), ("",)], "key string")
    assert Counter(r.key for r in find_captures(keys, archive).collect()) == {"org,example,hot)/": 42, "": 2}


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], SCHEMA)
    build_index(write_archives(pages, str(tmp_path)), str(tmp_path))
    assert find_captures(spark.createDataFrame([("a",)], "key string"), str(tmp_path)).count() == 0


@pytest.mark.parametrize("url, key", [
    ("https://user:word@WWW.Example.org:8080/A?b#c", "org,example,www:8080)/A?b"), ("http://10.0.0.1/x", "10.0.0.1)/x"),
    ("example.org", "org,example)"), ("", ")"), (None, ""),
])
def test_url_keys(spark, url, key):
    assert spark.createDataFrame([(url,)], "url string").select(url_key(F.col("url"))).first()[0] == key
