"""Fetching the per-country ZIP archives and landing their members in the lake.

Downloads and ZIP expansion run on executors with ``mapInPandas``: one task
per archive downloads it, and its members are then spread over many tasks
that each extract their own; nothing passes through the driver. File I/O on executors
goes through ``pyarrow.fs``, so destinations may be local paths or any
filesystem URI pyarrow knows (``hdfs://``, ``s3://``, ``gs://``).

Tasks can be retried, so every file is first written under a hidden
temporary name in its final directory and then moved into place: a retried
or repeated landing replaces same-named files and never leaves partial
ones. Member names are data: absolute names and names that climb out of the
destination (``..``) are refused, not written.
"""

from __future__ import annotations

import http.client
import posixpath
import urllib.request
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20

FETCH_SCHEMA = (
    "country string, url string, ok boolean, path string, n_bytes bigint, error string"
)
MEMBER_SCHEMA = (
    "country string, archive string, member string, path string, "
    "n_lines bigint, n_bytes bigint, error string"
)


def open_filesystem(uri: str):
    """(pyarrow filesystem, path) for a local path or a filesystem URI.

    Hadoop writes local URIs as ``file:/path``; pyarrow wants a bare path.
    """
    from pyarrow import fs as pafs

    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), uri


def _join_uri(root: str, rel: str) -> str:
    return f"{root.rstrip('/')}/{rel}"


def safe_member_path(name: str) -> str | None:
    """The member's path inside its destination, or None when it would
    escape it (absolute, drive-qualified or climbing with ``..``)."""
    clean = name.replace("\\", "/")
    if clean.startswith("/") or (len(clean) > 1 and clean[1] == ":"):
        return None
    parts = [p for p in clean.split("/") if p not in ("", ".")]
    if not parts or any(p == ".." for p in parts):
        return None
    return posixpath.join(*parts)


def archive_country(archive_name: str) -> str | None:
    """The ``<cc>`` of an archive named ``data-<cc>-csv.zip``."""
    if archive_name.startswith("data-") and archive_name.endswith("-csv.zip"):
        return archive_name[len("data-") : -len("-csv.zip")]
    return None


def download(url: str, filesystem, path: str, timeout_s: float, open_url=urllib.request.urlopen) -> tuple[int | None, str | None]:
    """Store what ``url`` gives at ``path``; returns its size, or the error of a
    download that failed, which leaves nothing behind."""
    folder, name = posixpath.split(path)
    tmp = f"{folder}/.{name}.{uuid.uuid4().hex}.part"
    try:
        n = 0
        with open_url(url, timeout=timeout_s) as src, filesystem.open_output_stream(tmp) as out:
            while chunk := src.read(CHUNK_BYTES):
                out.write(chunk)
                n += len(chunk)
            announced = src.headers.get("Content-Length")
        if announced is not None and n != int(announced):
            raise EOFError(f"{n} of {announced} bytes came")
        filesystem.move(tmp, path)
        return n, None
    except (OSError, ValueError, EOFError, http.client.HTTPException) as exc:
        _remove_quietly(filesystem, tmp)
        return None, f"{type(exc).__name__}: {exc}"


def fetch_archives(manifest: DataFrame, dest: str, timeout_s: float = 300.0) -> DataFrame:
    """Download every manifest archive (``country``, ``url``) into ``dest``.

    One status row per country: ``ok``, the stored ``path`` and size, or the
    ``error`` of a failed download (an HTTP error status, a missing file, a
    time-out, or a connection that breaks off before the announced length). A
    failure never stops the other countries.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = open_filesystem(dest)
        filesystem.create_dir(root, recursive=True)
        for pdf in batches:
            rows = []
            for country, url in zip(pdf["country"], pdf["url"]):
                name = url.rstrip("/").rsplit("/", 1)[-1]
                n, error = download(url, filesystem, f"{root}/{name}", timeout_s)
                rows.append((country, url, error is None, None if error else _join_uri(dest, name), n, error))
            yield pd.DataFrame(rows, columns=["country", "url", "ok", "path", "n_bytes", "error"])

    tasks = max(1, manifest.sparkSession.sparkContext.defaultParallelism)
    return manifest.select("country", "url").repartition(tasks, "country").mapInPandas(
        fetch, FETCH_SCHEMA
    )


def _remove_quietly(filesystem, path: str) -> None:
    from pyarrow import fs as pafs

    if filesystem.get_file_info(path).type != pafs.FileType.NotFound:
        filesystem.delete_file(path)


def _count_stream(read_chunk, write=None) -> tuple[int, int]:
    """Stream a member, returning (lines, bytes); a last line without a
    line break still counts as a line."""
    n_bytes = 0
    n_breaks = 0
    last = b""
    while chunk := read_chunk(CHUNK_BYTES):
        n_bytes += len(chunk)
        n_breaks += chunk.count(b"\n")
        last = chunk[-1:]
        if write is not None:
            write(chunk)
    n_lines = n_breaks + (1 if n_bytes and last != b"\n" else 0)
    return n_lines, n_bytes


LISTING_SCHEMA = "path string, archive string, country string, member string, error string"


def list_members(archives: DataFrame) -> DataFrame:
    """One row per file member of every archive (``path`` of a fetched
    ZIP), read from each archive's central directory without inflating
    anything. Directory entries are skipped. An archive that cannot be read
    has one row, without ``member`` and with ``error``."""

    def listing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path in pdf["path"]:
                src_fs, src_path = open_filesystem(path)
                archive = posixpath.basename(src_path)
                country = archive_country(archive)
                try:
                    with src_fs.open_input_file(src_path) as raw, zipfile.ZipFile(raw) as zf:
                        names = [info.filename for info in zf.infolist() if not info.is_dir()]
                except zipfile.BadZipFile as error:
                    rows.append((path, archive, country, None, f"not a readable archive: {error}"))
                    continue
                rows += [(path, archive, country, name, None) for name in names]
            yield pd.DataFrame(rows, columns=["path", "archive", "country", "member", "error"])

    tasks = max(1, archives.sparkSession.sparkContext.defaultParallelism)
    return (
        archives.where(F.col("path").isNotNull())
        .select("path")
        .repartition(tasks, "path")
        .mapInPandas(listing, LISTING_SCHEMA)
    )


#: What reading a member raises if its data or its entry in the archive is damaged,
#: encrypted or packed by an unknown method.
DAMAGED = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError)


def expand_archives(archives: DataFrame, lake: str | None = None, batch_rows: int = 1000) -> DataFrame:
    """Expand every member of every archive (``path`` of a fetched ZIP).

    One row per member: its archive, member name as stored (subdirectories
    kept), line and byte counts. When ``lake`` is given, each member is also
    landed at ``<lake>/country_data/<cc>/<member>``, replacing a same-named
    file and deleting nothing; ``path`` is then the landed file.

    Members are listed first from the archives' central directories and then
    spread over tasks, so one country's archive is expanded by many tasks at
    once; each task opens the archive for random access and streams only its
    own members in 1 MiB chunks, so memory does not grow with member size.
    Rows are emitted in batches of at most ``batch_rows``. A damaged member is
    reported in ``error`` and lands nothing; the other members do.
    """

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lake_fs, lake_root = open_filesystem(lake) if lake else (None, None)
        cols = ["country", "archive", "member", "path", "n_lines", "n_bytes", "error"]
        rows: list[tuple] = []
        for pdf in batches:
            for path, group in pdf.groupby("path", sort=False):
                if group["member"].isna().any():
                    first = group.iloc[0]
                    rows.append((first["country"], first["archive"], None, None, None, None, first["error"]))
                    continue
                src_fs, src_path = open_filesystem(path)
                with src_fs.open_input_file(src_path) as raw, zipfile.ZipFile(raw) as zf:
                    for archive, country, name in zip(group["archive"], group["country"], group["member"]):
                        try:
                            rows.append(_expand_member(zf, archive, country, name, lake, lake_fs, lake_root))
                        except DAMAGED as error:
                            rows.append((country, archive, name, None, None, None, f"damaged member: {error}"))
                        if len(rows) >= batch_rows:
                            yield pd.DataFrame(rows, columns=cols)
                            rows = []
        if rows:
            yield pd.DataFrame(rows, columns=cols)

    members = list_members(archives)
    tasks = max(1, archives.sparkSession.sparkContext.defaultParallelism)
    return members.repartition(tasks, "path", "member").mapInPandas(expand, MEMBER_SCHEMA)


def _expand_member(zf, archive, country, name, lake, lake_fs, lake_root) -> tuple:
    """Count (and, with a lake, land) one member; returns its status row."""
    rel = safe_member_path(name)
    if rel is None or (lake and country is None):
        return (country, archive, name, None, None, None, "member or archive name not usable as a lake path")
    with zf.open(name) as member:
        if not lake:
            n_lines, n_bytes = _count_stream(member.read)
            return (country, archive, name, None, n_lines, n_bytes, None)
        target = f"{lake_root}/country_data/{country}/{rel}"
        folder, base = posixpath.split(target)
        lake_fs.create_dir(folder, recursive=True)
        tmp = f"{folder}/.{base}.{uuid.uuid4().hex}.part"
        try:
            with lake_fs.open_output_stream(tmp) as out:
                n_lines, n_bytes = _count_stream(member.read, out.write)
        except DAMAGED:
            _remove_quietly(lake_fs, tmp)
            raise
        lake_fs.move(tmp, target)
    return (country, archive, name, _join_uri(lake, f"country_data/{country}/{rel}"), n_lines, n_bytes, None)


def land_archives(archives: DataFrame, lake: str) -> DataFrame:
    """Land every member of every archive in the lake (see :func:`expand_archives`)."""
    return expand_archives(archives, lake=lake)
