"""Plain-Python versions of the lake checks, to test the Spark jobs against."""

from __future__ import annotations

import csv
import io
from collections import defaultdict

import pyarrow.parquet as pq


def member_lines(folder: str) -> dict[tuple[str, str], list[tuple[int, str]]]:
    table = pq.read_table(f"{folder}/export_lines.parquet").to_pylist()
    members: dict[tuple[str, str], list[tuple[int, str]]] = defaultdict(list)
    for r in table:
        members[(r["archive"], r["member"])].append((r["line_nr"], r["line"]))
    for v in members.values():
        v.sort()
    return members


def member_records(lines: list[tuple[int, str]]) -> list[tuple[int, list[str]]]:
    """(first line number, fields) of each record after the header."""
    body = [(n, text[:-1] if text.endswith("\r") else text) for n, text in lines if n > 1]
    content = "".join(text + "\n" for _, text in body)
    numbers = [n for n, _ in body]
    reader = csv.reader(io.StringIO(content, newline=""), delimiter=";", quotechar='"', doublequote=True)
    out = []
    consumed = 0
    for fields in reader:
        first = numbers[consumed] if consumed < len(numbers) else None
        consumed = reader.line_num
        if fields:
            out.append((first, fields))
    return out
