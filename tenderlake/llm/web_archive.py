"""Write web pages to WARC archives and find them again by URL.

Every record is compressed on its own, so that it can be read from the middle of
an archive. The index has two levels. Captures are sorted by a key that starts
with the reversed host name (``org,example)/path``), so that a site's pages lie
together, and are written as lines in compressed blocks. A sparse directory at
the end of each index file holds the first key of every block. A lookup finds the
file, searches its directory by bisection, reads the few blocks that can hold the
key, and then only the bytes of the captures it wants.
"""

from __future__ import annotations

import gzip
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import islice
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.sources.archives import open_filesystem
from tenderlake.sources.storage import work_dir

#: Payloads under this many bytes are always written in full.
WORTH_REFERRING = 100
#: Captures in a compressed block of the index.
BLOCK = 2_000
#: Captures closer than this in an archive are read together, up to READ bytes.
GAP, READ = 1 << 16, 8 << 20
#: How hard to compress.
LEVEL = 5
DATE = "1970-01-01T00:00:00Z"

#: Where a record lies: ``id`` of the page, archive ``file``, ``offset`` and ``length`` in it.
CAPTURE = "key string, id long, file string, offset long, length long, kind string, digest string"
_CAPTURE = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in CAPTURE.split(", ")])
RECORD = "id long, url string, kind string, refers_to long, digest string, payload_bytes long, payload binary"
_RECORD = pa.schema(
    [("id", pa.int64()), ("url", pa.string()), ("kind", pa.string()), ("refers_to", pa.int64()), ("digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def url_key(url: Column) -> Column:
    """A URL's key: host name reversed and in lower case, then port, path and query.
    Scheme, credentials and fragment are dropped. NULL gives the empty key."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://", ""), r"#.*$", "")
    authority = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*", 0), r"^.*@", "")
    host = F.lower(F.regexp_replace(authority, r":[0-9]*$", ""))
    number = host.rlike(r"^[0-9.]+$") | host.startswith("[")
    name = F.when(number, host).otherwise(F.concat_ws(",", F.reverse(F.split(host, r"\."))))
    return F.coalesce(F.concat(name, F.regexp_extract(authority, r":[0-9]+$", 0), F.lit(")"), F.regexp_replace(rest, r"^[^/?]*", "")), F.lit(""))


def _record(number: int | None, url: str | None, first: int | None, digest: str, size: int, payload: bytes | None, date: str) -> bytes:
    """One record. A revisit keeps the headers of the response, not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    content = http + (payload or b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if number is None else number}>"]
    lines += [f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {re.sub(r'[\r\n]', ' ', url)}")
    if first is not None:
        lines.append(f"WARC-Refers-To: <urn:page:{first}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines.append(f"Content-Length: {len(content)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + content + b"\r\n\r\n"


def _headers(text: bytes) -> dict[str, str]:
    pairs = (line.split(": ", 1) for line in text.decode().split("\r\n")[1:])
    return {name.lower(): value for name, value in pairs}


def parse_record(record: bytes) -> dict[str, Any]:
    """Read a record that :func:`write_archives` wrote: ``id``, ``url``, ``kind``,
    ``refers_to``, ``digest``, ``payload_bytes`` and ``payload`` (None for a revisit)."""
    head, content = record.split(b"\r\n\r\n", 1)
    warc = _headers(head)
    http, payload = content[: int(warc["content-length"])].split(b"\r\n\r\n", 1)
    number = lambda name: int(warc[name][10:-1]) if warc.get(name, "<urn:page:>") != "<urn:page:>" else None
    kind, digest, size = warc["warc-type"], warc["warc-payload-digest"].removeprefix("sha256:"), int(_headers(http)["content-length"])
    if kind == "response" and (size, digest) != (len(payload), sha256(payload).hexdigest()):
        raise ValueError(f"record {warc['warc-record-id']} is damaged")
    return {
        "id": number("warc-record-id"), "url": warc.get("warc-target-uri"), "kind": kind, "refers_to": number("warc-refers-to"),
        "digest": digest, "payload_bytes": size, "payload": payload if kind == "response" else None,
    }


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_CAPTURE)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _CAPTURE)], schema=_CAPTURE)


def _written(folder: str, date: str):
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_filesystem(folder)
        system.create_dir(root, recursive=True)
        # A repeated task writes another file; captures name the one that counts.
        name, at, out = f"pages-{uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if batch.num_rows and out is None:
                out = system.open_output_stream(f"{root}/{name}", compression=None)
            rows = []
            for row in batch.to_pylist():
                record = _record(row["id"], row["url"], row["first"], row["digest"], row["size"], row["payload"], date)
                data = gzip.compress(record, LEVEL, mtime=0)
                out.write(data)
                rows.append((row["key"], row["id"], name, at, len(data), "response" if row["first"] is None else "revisit", row["digest"]))
                at += len(data)
            yield _table(rows)
        if out is not None:
            out.close()

    return write


def write_archives(pages: DataFrame, folder: str, date: str = DATE) -> DataFrame:
    """Write a WARC record for each row of ``pages`` to archives in ``folder``.

    ``pages`` has ``page_id``, ``url`` and ``html`` (NULL: an empty payload). Of
    records with equal payloads of at least 100 bytes, that of the smallest id
    holds the payload and the others refer to it. Rows that repeat its id hold it
    too; NULL ids never are the first. Executors write the archives; a task that is
    repeated leaves a file that no capture names. Returns the captures, stored in
    ``folder``: where each record lies.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col("page_id").cast("long").alias("id"), "url", url_key(F.col("url")).alias("key"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    large = F.octet_length("payload") >= WORTH_REFERRING
    # Only payloads that repeat take part in the join; it is skewed where one is
    # very common, which adaptive execution splits.
    firsts = rows.where(large).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(firsts, "digest", "left").withColumn("first", F.when(large & ~F.col("id").eqNullSafe(F.col("first")), F.col("first")))
    captures = rows.select("id", "url", "key", "first", "digest", F.when(F.col("first").isNull(), F.col("payload")).alias("payload"), F.octet_length("payload").alias("size"))
    captures.mapInArrow(_written(f"{folder}/archives", date), CAPTURE).write.parquet(f"{folder}/captures")
    return spark.read.schema(CAPTURE).parquet(f"{folder}/captures")


def _indexed(folder: str):
    """Write the sorted captures of one task as an index file: compressed blocks of
    lines, the directory (first key, offset and length of each block), and the
    length of the directory in the last eight bytes."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(row.values()) for batch in batches for row in batch.to_pylist())
        block = list(islice(rows, BLOCK))
        if not block:
            return
        system, root = open_filesystem(folder)
        system.create_dir(root, recursive=True)
        name, at, directory, first = f"captures-{uuid4().hex}.idx", 0, [], block[0][0]
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            while block:
                data = gzip.compress("\n".join(map(json.dumps, block)).encode(), LEVEL, mtime=0)
                out.write(data)
                directory.append((block[0][0], at, len(data)))
                at, last = at + len(data), block[-1][0]
                block = list(islice(rows, BLOCK))
            data = gzip.compress(json.dumps(directory).encode(), LEVEL, mtime=0)
            out.write(data + len(data).to_bytes(8, "big"))
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (first, last, name)], names=["first", "last", "file"])

    return write


def build_index(captures: DataFrame, folder: str) -> None:
    """Sort the captures by key and write them as index files in ``folder``. A key with
    very many captures may fill several files."""
    captures.repartitionByRange("key", "id", "offset").sortWithinPartitions("key", "id", "offset").mapInArrow(
        _indexed(f"{folder}/index"), "first string, last string, file string"
    ).write.parquet(f"{folder}/index_files")


class IndexFile:
    """Looks up keys in one index file. Keys asked for in order read each block once."""

    def __init__(self, system: Any, path: str) -> None:
        self._file = system.open_input_file(path)
        end = self._file.size() - 8
        length = int.from_bytes(self._file.read_at(8, end), "big")
        self._directory = json.loads(gzip.decompress(self._file.read_at(length, end - length)))
        self._firsts = [entry[0] for entry in self._directory]
        self._held: tuple[int, list[list]] = (-1, [])

    def _block(self, number: int) -> list[list]:
        if self._held[0] != number:
            _, offset, length = self._directory[number]
            lines = gzip.decompress(self._file.read_at(length, offset)).decode().split("\n")
            self._held = number, [json.loads(line) for line in lines]
        return self._held[1]

    def captures(self, key: str) -> Iterator[tuple]:
        """All captures of ``key``: they start at the latest in the last block whose first key is smaller."""
        for number in range(max(0, bisect_left(self._firsts, key) - 1), bisect_right(self._firsts, key)):
            block = self._block(number)
            low = bisect_left(block, key, key=lambda entry: entry[0])
            yield from map(tuple, block[low : bisect_right(block, key, low, key=lambda entry: entry[0])])


def find_captures(keys: DataFrame, folder: str) -> DataFrame:
    """All captures of the URL keys in ``keys`` (column ``key``; see :func:`url_key`).

    Repeated keys count once; unknown ones give no rows. Every task knows the first
    and last key of each index file (one small row for a file of many captures).
    """
    spark = keys.sparkSession
    files = sorted(map(tuple, spark.read.schema("first string, last string, file string").parquet(f"{folder}/index_files").collect()))
    firsts, lasts = [f[0] for f in files], [f[1] for f in files]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = [(n, key) for key in batch["key"].to_pylist() for n in range(bisect_left(lasts, key), bisect_right(firsts, key))]
            yield pa.RecordBatch.from_arrays([pa.array([a[0] for a in asked], pa.int64()), pa.array([a[1] for a in asked], pa.string())], names=["number", "key"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_filesystem(f"{folder}/index")
        number, index = -1, None
        for batch in batches:
            for asked, key in zip(batch["number"].to_pylist(), batch["key"].to_pylist()):
                if asked != number:
                    number, index = asked, IndexFile(system, f"{root}/{files[asked][2]}")
                found = index.captures(key)
                while rows := list(islice(found, BLOCK)):
                    yield _table(rows)

    asked = keys.select("key").distinct().mapInArrow(assign, "number long, key string")
    return asked.repartitionByRange("number", "key").sortWithinPartitions("number", "key").mapInArrow(search, CAPTURE)


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Captures that lie close together: archive, begin, end, and their offsets and lengths."""
    file, begin, end, held = None, 0, 0, []
    for batch in batches:
        for name, offset, length in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))):
            if held and (name != file or offset > end + GAP or offset + length > begin + READ):
                yield file, begin, end, held
                held = []
            if not held:
                file, begin = name, offset
            held.append((offset, length))
            end = offset + length
    if held:
        yield file, begin, end, held


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """The records behind ``captures``, read by ranges of bytes from the archives in ``folder``.

    Returns ``id``, ``url``, ``kind`` (``response`` or ``revisit``), ``refers_to``,
    and ``digest`` and size of the full payload (``payload_bytes``); ``payload`` is
    NULL for a revisit. Digests of responses are checked.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_filesystem(f"{folder}/archives")
        name, archive = None, None
        for file, begin, end, places in _stretches(batches):
            if file != name:
                name, archive = file, system.open_input_file(f"{root}/{file}")
            data = archive.read_at(end - begin, begin)
            records = [parse_record(gzip.decompress(data[o - begin : o - begin + n])) for o, n in places]
            yield pa.RecordBatch.from_pylist(records, schema=_RECORD)

    return captures.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, index them, and read each page's records back by its URL."""
    pages, archive = spark.read.parquet(f"{folder}/pages.parquet"), work_dir(spark, "archive")
    build_index(write_archives(pages, archive), archive)
    records = read_captures(find_captures(pages.select(url_key(F.col("url")).alias("key")), archive), archive)
    return records.select(
        F.col("id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), F.col("kind").alias("record_type"), "refers_to"
    )
