"""Find passages of benchmark items in documents by Wu-Manber search.

The patterns are all windows of ten consecutive words of the items; an item of
fewer words is one pattern. Patterns of one length share a search: a table says
for each pair of words how far the search may move on, as no pattern ends
sooner; where it may not, the patterns that end in this pair are looked up by
its print and compared word by word. Texts are cut into many short lanes that
the search walks side by side, so each step is one array operation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.prints import ALPHANUMERIC_FOLDED, U64, Words, blocks, mixed, utf8
from tenderlake.llm.rows import ROW, carried, stored, texts_of

WINDOW = 10
#: Windows of benchmark items that are searched for at once, about 250 MB of
#: tables. More are searched in further passes over the documents.
PATTERNS = 1_000_000
#: Words of a lane.
LANE = 64


def _pair(words: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Print of the block of ``width`` words that ends at each position."""
    return mixed(words[at - 1] * U64(3) + words[at]) if width == 2 else words[at]


class PatternSearch:
    """Wu-Manber search for word sequences of one length."""

    def __init__(self, patterns: np.ndarray, length: int) -> None:
        self.length, self.width = length, min(2, length)
        bits = min(24, max(12, len(patterns).bit_length() + 6))
        self._mask = U64((1 << bits) - 1)
        self._shift = np.full(1 << bits, length - self.width + 1, np.int64)
        for end in range(self.width - 1, length):
            block = _pair(patterns.T, np.full(1, end), self.width)[0]
            np.minimum.at(self._shift, (block & self._mask).astype(np.int64), length - 1 - end)
        suffix = _pair(patterns.T, np.full(1, length - 1), self.width)[0]
        self._order = np.argsort(suffix, kind="stable")
        self._suffix, self._patterns = suffix[self._order], patterns

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and pattern number of every occurrence in ``words``."""
        at = np.arange(self.length - 1, len(words), LANE)
        until = np.minimum(at + LANE, len(words))
        stops = []
        while len(at):
            shift = self._shift[(_pair(words, at, self.width) & self._mask).astype(np.int64)]
            stops.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < until
            at, until = at[going], until[going]
        ends = np.concatenate(stops) if stops else np.zeros(0, np.int64)
        suffix = _pair(words, ends, self.width)
        low, high = np.searchsorted(self._suffix, suffix, "left"), np.searchsorted(self._suffix, suffix, "right")
        count = high - low
        starts = np.repeat(ends, count) - self.length + 1
        first = np.repeat(low - np.cumsum(count) + count, count)
        pattern = self._order[first + np.arange(len(first))]
        for k in range(self.length):
            same = words[starts + k] == self._patterns[pattern, k]
            starts, pattern = starts[same], pattern[same]
        return starts, pattern


class Items:
    """The windows of a set of benchmark items, ready to search for."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW) -> None:
        self.ids = sorted({i for i, _ in items})
        number = {i: k for k, i in enumerate(self.ids)}
        windows: dict[int, dict[bytes, set[int]]] = {}
        for item, text in items:
            words = Words([text.encode()], ALPHANUMERIC_FOLDED).prints
            length = min(window, len(words))
            for k in range(len(words) - length + 1 if length else 0):
                windows.setdefault(length, {}).setdefault(words[k : k + length].tobytes(), set()).add(number[item])
        self.searches = [
            (PatternSearch(np.frombuffer(b"".join(found), U64).reshape(-1, n), n), [sorted(x) for x in found.values()])
            for n, found in sorted(windows.items())
        ]

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, list[int], list[str]]]:
        """For each text: number of words, hit stretches as begin, end, begin,
        end ..., and the ids of the items with occurring windows."""
        for low, high in blocks(texts):
            words = Words(texts[low:high], ALPHANUMERIC_FOLDED)
            # A gap of one empty word after each text keeps matches inside it.
            place = np.arange(len(words.prints)) + words.text
            line = np.zeros(len(words.prints) + high - low, U64)
            line[place] = words.prints
            hit = np.zeros(len(line) + 1, np.int64)
            items: dict[int, set[int]] = {}
            begins = words.bounds[:-1] + np.arange(high - low)
            for search, owners in self.searches:
                starts, patterns = search.find(line)
                np.add.at(hit, starts, 1)
                np.add.at(hit, starts + search.length, -1)
                text = np.searchsorted(begins, starts, "right") - 1
                for pair in set(zip(text.tolist(), patterns.tolist(), strict=True)):
                    items.setdefault(pair[0], set()).update(owners[pair[1]])
            edges = np.flatnonzero(np.diff(np.cumsum(hit) > 0, prepend=False))
            for k in range(high - low):
                n = int(words.bounds[k + 1] - words.bounds[k])
                spans = edges[slice(*np.searchsorted(edges, (begins[k], begins[k] + n + 1)))] - begins[k] if k in items else edges[:0]
                yield n, spans.tolist(), [self.ids[i] for i in sorted(items.get(k, ()))]


def _merged(spans: list[int], more: list[int]) -> list[int]:
    """The union of two lists of stretches."""
    out: list[int] = []
    for begin, end in sorted([*zip(spans[::2], spans[1::2]), *zip(more[::2], more[1::2])]):
        if out and begin <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [begin, end]
    return out


def _item_blocks(items: DataFrame, window: int, patterns: int) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    for item, text in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").dropna().toLocalIterator():
        if size and size + text.count(" ") + 1 > patterns:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text) // 2 + 1 if len(text) < 2 * window else text.count(" ") + 1
    yield block


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW, patterns: int = PATTERNS) -> DataFrame:
    """Stretches of documents that occur in benchmark items.

    ``docs`` has ``text``; ``items`` has ``item_id`` and ``text``. Returns the
    input rows as a struct with ``n_words``, ``hits`` (word ranges as begin,
    end, begin, end ..., disjoint and in order) and ``items`` (ids, as sorted
    strings). NULL and empty texts have no words; items without words are never
    found; a NULL item_id counts as an empty one. Items are read in blocks of a
    bounded number of windows; each block is one pass over the documents.
    """
    spark = docs.sparkSession
    rows = carried(
        docs, n_words=F.lit(0).cast("long"),
        hits=F.array().cast("array<int>"), items=F.array().cast("array<string>"),
    )
    for number, block in enumerate(_item_blocks(items, window, patterns)):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            wanted = Items(shared.value, window)
            for batch in batches:
                before = zip(batch["hits"].to_pylist(), batch["items"].to_pylist(), strict=True)
                found = [
                    (n, _merged(old, hits), sorted({*ids, *had}))
                    for (n, hits, ids), (old, had) in zip(wanted.search(utf8(texts_of(batch))), before, strict=True)
                ]
                n, hits, ids = map(list, zip(*found)) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays(
                    [batch[ROW], pa.array(n, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(ids, pa.list_(pa.string()))],
                    names=[ROW, "n_words", "hits", "items"],
                )

        rows = (stored(rows) if number else rows).mapInArrow(search, rows.schema)
    return rows


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    n_hit = F.aggregate(
        F.transform("hits", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x
    )
    return benchmark_hits(docs, items).select(
        f"{ROW}.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
