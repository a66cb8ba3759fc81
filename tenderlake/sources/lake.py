"""The raw lake: ``country_data/<cc>/<member>`` files, and reading them.

The transform reads every ``.csv`` file at any depth under the country
directories (and nothing else, such as ``readme`` text files) as
``;``-separated CSV bound by position to the 138 export columns. Quoted
fields may hold ``;``, ``""`` and line breaks. A file may be read in slices by
many tasks.

The checks on physical lines (header and field-count checks) run on a
lines table with one row per physical line: ``archive``, ``member``,
``line_nr`` and ``line``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions.columns import EXPORT_COLUMNS
from tenderlake.operators.curate import CURATED_FROM, curate
from tenderlake.sources.delimited import Dialect, file_path, parse_lines, read_files

# The dialect of the export files.
EXPORT = Dialect()

_LAKE_PATH = r"(?:^|/)country_data/([^/]+)/(.+)$"


def lake_parts(path: Column) -> tuple[Column, Column, Column]:
    """(relative path, country, member) of a lake file URI."""
    rel = F.regexp_extract(path, r"(country_data/[^/]+/.+)$", 1)
    country = F.regexp_extract(path, _LAKE_PATH, 1)
    member = F.regexp_extract(path, _LAKE_PATH, 2)
    return rel, country, member


def _lake_files(lake: str) -> str:
    return f"{lake.rstrip('/')}/country_data"


def read_raw(spark: SparkSession, lake: str, columns: Sequence[str] = EXPORT_COLUMNS, dialect: Dialect = EXPORT) -> DataFrame:
    """Raw export records of every lake ``.csv`` file, the ``columns`` asked for as
    text, plus ``archive`` and ``member`` naming where each record came from.

    Each file's first line is a header and is skipped whatever it says;
    fields bind by position; missing trailing fields are NULL and extra ones
    dropped; empty fields are NULL; blank lines give no record. Carriage
    returns before a line break are not data, also where a file mixes line
    ends. Large files are read in slices by many tasks, small ones whole, by
    the same rules.
    """
    raw = read_files(spark, _lake_files(lake), dialect, EXPORT_COLUMNS, columns)
    _, country, member = lake_parts(F.col("file"))
    return raw.select(
        F.concat(F.lit("data-"), country, F.lit("-csv.zip")).alias("archive"), member.alias("member"), *columns
    )


def scan_lake(spark: SparkSession, lake: str) -> DataFrame:
    """Every lake record with ``archive``, ``member`` and the 13 curated columns."""
    return curate(read_raw(spark, lake, CURATED_FROM), keep=("archive", "member"))


INDEX_DIR = "_index"


def index_path(lake: str) -> str:
    """Folder of the lake's line-count index (skipped by data readers)."""
    return f"{lake.rstrip('/')}/{INDEX_DIR}"


def record_landed(members: DataFrame, lake: str) -> None:
    """Append landed members' line and byte counts to the lake index.

    ``members`` are landing status rows (``path`` of the landed file,
    ``n_lines``, ``n_bytes``); rows without a landed path are skipped. A file
    landed again simply gets a newer entry.
    """
    (
        members.where(F.col("path").isNotNull())
        .select(
            F.col("path").alias("uri"),
            "n_lines",
            "n_bytes",
            F.current_timestamp().alias("indexed_at"),
        )
        .coalesce(1)
        .write.mode("append")
        .parquet(index_path(lake))
    )


def _index_entries(spark: SparkSession, lake: str) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(index_path(lake))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    entries = spark.read.parquet(index_path(lake))
    latest = F.max_by(F.struct("n_lines", "n_bytes"), "indexed_at")
    return entries.groupBy(_uri_key(F.col("uri")).alias("key")).agg(latest.alias("_indexed")).select(
        "key", F.col("_indexed.n_lines").alias("n_lines"), F.col("_indexed.n_bytes").alias("n_bytes")
    )


def _uri_key(uri: Column) -> Column:
    """Lake-relative path of a file URI (``file:/x`` and ``file:///x`` agree)."""
    return F.regexp_extract(uri, r"(country_data/.+)$", 1)


def _literal(path: str) -> str:
    """A path that Spark does not take for a pattern."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def lake_listing(spark: SparkSession, lake: str) -> DataFrame:
    """One row per lake file: relative ``path``, ``country`` and ``n_lines``.

    File names and sizes come from a metadata-only ``binaryFile`` scan (the
    content column is pruned, so files are not read). Line counts come from
    the index that landing keeps; only files missing from it, or whose size
    differs from the indexed one, are read, with a distributed text scan
    split on ``\\n``. Empty files count 0 lines.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(_lake_files(lake))
        .select(F.col("path").alias("uri"), F.col("length"))
        .withColumn("key", _uri_key(F.col("uri")))
    )
    index = _index_entries(spark, lake)
    if index is not None:
        files = files.join(index, "key", "left").withColumn(
            "n_lines", F.when(F.col("n_bytes") == F.col("length"), F.col("n_lines"))
        )
    else:
        files = files.withColumn("n_lines", F.lit(None).cast("bigint"))
    unknown = [_literal(r.uri) for r in files.where(F.col("n_lines").isNull()).select("uri").collect()]
    if unknown:
        counted = (
            spark.read.option("lineSep", "\n")
            .text(unknown)
            .groupBy(_uri_key(file_path()).alias("key"))
            .agg(F.count(F.lit(1)).alias("_counted"))
        )
        files = files.join(counted, "key", "left").withColumn(
            "n_lines", F.coalesce("n_lines", "_counted")
        )
    _, country, _ = lake_parts(F.col("uri"))
    return files.select(
        F.col("key").alias("path"),
        country.alias("country"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
    )


def lake_file_selection(listing: DataFrame) -> DataFrame:
    """Mark the lake files the transform reads: ``.csv`` (lower case) at any
    depth under a country directory."""
    return listing.select(
        "path",
        F.col("path").rlike(r"\Acountry_data/[^/]+/(.+/)?[^/]+\.csv\z").alias("selected"),
        "n_lines",
    )


def header_check(lines: DataFrame, expected: tuple[str, ...] = EXPORT_COLUMNS) -> DataFrame:
    """Per ``.csv`` member: byte order mark, CR line end and whether the
    header (line 1, without those) equals the declared export columns."""
    csv_lines = lines.where(F.col("member").endswith(".csv"))
    per_member = csv_lines.groupBy("archive", "member").agg(
        F.max(F.when(F.col("line_nr") == 1, F.col("line"))).alias("header"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    header = F.col("header")
    bom = header.startswith("﻿")
    crlf = header.endswith("\r")
    bare = F.regexp_replace(F.regexp_replace(header, "^﻿", ""), "\r$", "")
    return per_member.select(
        "archive",
        "member",
        F.coalesce(bom, F.lit(False)).alias("bom"),
        F.coalesce(crlf, F.lit(False)).alias("crlf"),
        F.coalesce(bare == F.lit(";".join(expected)), F.lit(False)).alias("header_ok"),
        "n_lines",
    )


CHUNK_LINES = 100_000


def parse_members(lines: DataFrame, columns: Sequence[str] = (), dialect: Dialect = EXPORT) -> DataFrame:
    """The records of ``.csv`` members, given as physical lines, by the rules of
    :func:`read_raw`.

    Returns one row per record: ``archive``, ``member``, ``line_nr`` of its first
    line, ``n_fields`` and the export ``columns`` asked for. Members are parsed in
    slices of ``CHUNK_LINES`` lines, so no task holds a whole member.
    """
    slices = lines.where(F.col("member").endswith(".csv")).select(
        F.concat_ws("\0", "archive", "member").alias("file"),
        F.floor((F.col("line_nr") - 1) / CHUNK_LINES).alias("slice"),
        F.col("line_nr").cast("long").alias("line"),
        F.col("line").alias("value"),
    ).repartition("file", "slice").sortWithinPartitions("file", "slice", "line")
    name = lambda which: F.substring_index("file", "\0", which)
    return parse_lines(slices, dialect, EXPORT_COLUMNS, columns).select(
        name(1).alias("archive"), name(-1).alias("member"), F.col("line").cast("int").alias("line_nr"), "n_fields", *columns
    )


def malformed_lines(lines: DataFrame, width: int = len(EXPORT_COLUMNS)) -> DataFrame:
    """Records whose field count is not the export's ``width``."""
    return parse_members(lines).where(F.col("n_fields") != width)


def header_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per ``.csv`` member: byte order mark, CR line end and whether the header (line 1,
    without those) equals the declared export columns. Reads the tables in ``folder``."""
    return header_check(spark.read.parquet(f"{folder.rstrip('/')}/export_lines.parquet"))


def malformed_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose field count is not the export's ``width``. Reads the tables in
    ``folder``."""
    return malformed_lines(spark.read.parquet(f"{folder.rstrip('/')}/export_lines.parquet"))


# Expected-result SQL (DuckDB) over `export_lines`.
HEADER_CHECK_SQL = f"""
SELECT archive, member,
       coalesce(starts_with(header, chr(65279)), FALSE) AS bom,
       coalesce(ends_with(header, chr(13)), FALSE) AS crlf,
       coalesce(regexp_replace(regexp_replace(header, '^' || chr(65279), ''), chr(13) || '$', '')
                = '{";".join(EXPORT_COLUMNS)}', FALSE) AS header_ok,
       n_lines
FROM (SELECT archive, member, max(line) FILTER (WHERE line_nr = 1) AS header, count(*) AS n_lines
      FROM export_lines WHERE member LIKE '%.csv' GROUP BY archive, member)
"""
