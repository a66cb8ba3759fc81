"""Align the tokens of two tokenizers and count which ones stand for each other.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte,
a group of tokens ends, and the two tokens that end there are linked. Most groups
hold one token of each side with equal bytes. An identity map made from the two
vocabularies, from each id of the first to the id of the second with the same
bytes, recognises these: they are counted in a vector as long as the vocabulary,
and only the links of other groups are shuffled as pairs of ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.rows import saved

#: How a byte-level tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
#: Very long blanks before a word. All but the last one make a token group of
#: their own, so the text may be cut there; uncut, they exceed the stack.
LONG_BLANKS = re.compile(r"[ \t\n\r]{10000,}(?=[ \t\n\r]\S)")
#: Bytes of text that are aligned in one go.
BLOCK = 1 << 20
#: A pair of ids is frequent if it makes at least this part of all links. So
#: there are at most as many frequent pairs, and all tasks can know them.
FREQUENT = 1 << 16


def _content(path: str) -> bytes:
    system, name = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
    with system.open_input_stream(name) as stream:
        return stream.read()


def _bytes_of_letters() -> dict[str, int]:
    """The byte for which each letter of a byte-level vocabulary stands: printable
    Latin-1 characters are themselves, the other bytes follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteLevel:
    """A byte-level tokenizer from the JSON file of its vocabulary, whose ids
    follow the order of merges. Special tokens in a text are plain text."""

    def __init__(self, path: str) -> None:
        letters = _bytes_of_letters()
        model = json.loads(_content(path))
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.tokens[number] = token
        self._encoding = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoded(f" {t}") for t in texts]

    def _encoded(self, text: str) -> list[int]:
        cuts = [m.end() for m in LONG_BLANKS.finditer(text)] if len(text) > 10_000 else []
        return [i for low, high in zip([0, *cuts], [*cuts, None]) for i in self._encoding.encode_ordinary(text[low:high])]


class Pieces:
    """A tokenizer of word pieces, which puts a space before each text itself."""

    def __init__(self, path: str) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=_content(path))
        names = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.tokens = [
            bytes([int(n[3:5], 16)]) if self._model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)
        ]
        self.plain = [not (self._model.is_byte(i) or self._model.is_control(i) or self._model.is_unknown(i)) for i in range(len(names))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


def _ends(lengths: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of either side end where one of the other side ends."""
    one, two = np.cumsum(lengths), np.cumsum(others)
    _, first, second = np.intersect1d(one, two, assume_unique=True, return_indices=True)
    a, b = np.zeros(len(one), bool), np.zeros(len(two), bool)
    a[first], b[second] = True, True
    return a, b


def _counted(rows: np.ndarray, keys: np.ndarray, n_rows: int, span: int) -> tuple[pa.ListArray, pa.ListArray]:
    """The distinct keys of each row and how often they occur there."""
    found, times = np.unique(rows * span + keys, return_counts=True)
    offsets = pa.array(np.searchsorted(found, np.arange(n_rows + 1) * span), pa.int32())
    return tuple(pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (found % span, times))


class Aligner:
    """Aligns the tokens of whole texts."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        self.a, self.b = ByteLevel(byte_level), Pieces(pieces)
        self.a_length, self.b_length = (np.array([len(t) for t in side.tokens]) for side in (self.a, self.b))
        same = {t: i for i, t in enumerate(self.b.tokens) if self.b.plain[i]}
        #: The id of the second tokenizer with the same bytes, or -1.
        self.identity = np.array([same.get(t, -1) for t in self.a.tokens])
        written = lambda n, sign: np.array([f"{i}{sign}" for i in range(n)], object)
        self._written = [written(len(side.tokens), sign) for side in (self.a, self.b) for sign in (",", "|;"[side is self.b])]

    def _usable(self, text: str, a: list[int], b: list[int]) -> bool:
        content = f" {text}".encode()
        return b"".join([self.a.tokens[i] for i in a]) == content == b"".join([self.b.tokens[i] for i in b])

    def aligned(self, texts: list[str]) -> list[pa.Array]:
        """For each text: tokens of either side, groups, the groups as text, ids of
        the first side in groups of equal bytes and how often, and other links
        (pairs of ids as one number) and how often."""
        a, b = self.a.encode(texts), self.b.encode(texts)
        for k, text in enumerate(texts):
            if not text or not self._usable(text, a[k], b[k]):
                a[k] = b[k] = []
        n_a, n_b = (np.array([len(x) for x in side], np.int64) for side in (a, b))
        a, b = (np.fromiter((i for x in side for i in x), np.int64) for side in (a, b))
        a_last, b_last = _ends(self.a_length[a], self.b_length[b])
        a_ends, b_ends = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        n_groups = np.diff(np.searchsorted(a_ends, np.cumsum([0, *n_a]), "right"))
        text = np.repeat(np.arange(len(texts)), n_groups)

        one, two = a[a_last], b[b_last]
        single = (np.diff(a_ends, prepend=0) == 1) & (np.diff(b_ends, prepend=0) == 1) & (self.identity[one] == two)
        other = ~single
        same = _counted(text[single], one[single], len(texts), len(self.a.tokens))
        links = _counted(text[other], one[other] * len(self.b.tokens) + two[other], len(texts), len(self.a.tokens) * len(self.b.tokens))

        # Each group writes its tokens of the first side, then those of the second.
        out = np.empty(len(a) + len(b), object)
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        comma_a, bar, comma_b, semicolon = self._written
        out[np.arange(len(a)) + np.concatenate([[0], b_ends])[a_group]] = np.where(a_last, bar[a], comma_a[a])
        out[np.arange(len(b)) + np.concatenate([a_ends, [0]])[b_group]] = np.where(b_last, semicolon[b], comma_b[b])
        cuts = np.cumsum([0, *(n_a + n_b)]).tolist()
        groups = ["".join(out[low:high])[:-1] for low, high in zip(cuts, cuts[1:])]
        return [pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(groups, pa.string()), *same, *links]


@lru_cache(maxsize=2)
def _aligner(byte_level: str, pieces: str) -> Aligner:
    """One for each Python worker."""
    return Aligner(byte_level, pieces)


ALIGNED = ["n_a", "n_b", "n_groups", "groups", "same", "same_n", "links", "links_n"]


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens that two tokenizers make of each text.

    ``docs`` has ``doc_id`` and ``text``; ``byte_level`` and ``pieces`` are the
    tokenizers' files, which every executor can read. Returns one row for each
    input row: ``doc_id``, the number of tokens of either side (``n_a``, ``n_b``),
    ``n_groups``, the ``groups`` as ids (``a1,a2|b1;a3|b2``), ``same`` and
    ``same_n`` (ids of the first tokenizer in groups of one token each with equal
    bytes, and how often), ``links`` and ``links_n`` (other linked pairs, as first
    id times size of the second vocabulary plus second id). NULL and empty texts,
    and those that a tokenizer changes, have no tokens. No text is cut, however long.
    """

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            cuts = np.unique([0, *np.flatnonzero(np.diff(size // BLOCK)) + 1, batch.num_rows]).tolist()
            for low, high in zip(cuts, cuts[1:]):
                part = batch.slice(low, high - low)
                columns = aligner.aligned([t or "" for t in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], names=["doc_id", *ALIGNED])

    lists = "same array<long>, same_n array<long>, links array<long>, links_n array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, f"doc_id long, n_a long, n_b long, n_groups long, groups string, {lists}"
    )


def _same_totals(size: int):
    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(batch["same"].flatten(), batch["same_n"].flatten(), size).astype(np.int64)
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], names=["id", "n"])

    return total


def _vector(rows: DataFrame, size: int) -> np.ndarray:
    """Values of at most ``size`` ids, as an array."""
    out = np.zeros(size, np.int64)
    for number, value in rows.toLocalIterator():
        out[number] = value
    return out


def _with_known_counts(same: np.ndarray, identity: np.ndarray, best: np.ndarray, frequent: np.ndarray, times: np.ndarray):
    """Sum up the links whose counts every task knows, and leave the rare ones."""
    top = same == np.where(identity < 0, -1, best[identity])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_rows = batch.num_rows
            if not n_rows:
                continue

            def of_rows(name: str, batch=batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch[name]))
                return row, batch[name].flatten().to_numpy(), batch[f"{name}_n"].flatten().to_numpy()

            total, n_best = np.zeros(n_rows, np.int64), np.zeros(n_rows, np.int64)
            row, ids, n = of_rows("same")
            np.add.at(total, row, n * same[ids])
            np.add.at(n_best, row, n * top[ids])
            row, pairs, n = of_rows("links")
            place = np.minimum(np.searchsorted(frequent, pairs), max(0, len(frequent) - 1))
            known = frequent[place] == pairs if len(frequent) else np.zeros(len(pairs), bool)
            if known.any():
                count = times[place[known]]
                np.add.at(total, row[known], n[known] * count)
                np.add.at(n_best, row[known], n[known] * (count == best[pairs[known] % len(best)]))
            rest = ~known
            offsets = pa.array(np.searchsorted(row[rest], np.arange(n_rows + 1)), pa.int32())
            rare = [pa.ListArray.from_arrays(offsets, pa.array(v[rest])) for v in (pairs, n)]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(n_best), pa.array(total), *rare], names=["row", "n_best", "count_sum", "links", "links_n"]
            )

    return add


def link_statistics(aligned: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How common the links of each document are in the whole corpus.

    ``aligned`` has ``row``, which tells its rows apart, and the columns ``same``,
    ``same_n``, ``links`` and ``links_n`` of :func:`align_tokens`; it is read
    several times, so it should be stored. A pair's count is the number of links
    that hold it. Returns for each ``row`` the number of links whose count is the
    highest of their second id (``n_best``) and the sum of all counts (``count_sum``).
    """
    spark, aligner = aligned.sparkSession, _aligner(byte_level, pieces)
    size_a, size_b = len(aligner.a.tokens), len(aligner.b.tokens)
    same = _vector(aligned.select("same", "same_n").mapInArrow(_same_totals(size_a), "id long, n long").groupBy("id").agg(F.sum("n")), size_a)
    exploded = aligned.select(F.explode(F.arrays_zip("links", "links_n")).alias("x")).select("x.links", "x.links_n")
    counts = saved(exploded.groupBy("links").agg(F.sum("links_n").alias("n")), "token-links")

    second = (F.col("links") % size_b).alias("second")
    best = _vector(counts.groupBy(second).agg(F.max("n")), size_b)
    paired = aligner.identity >= 0
    np.maximum.at(best, aligner.identity[paired], same[paired])
    total = int(same.sum()) + (counts.agg(F.sum("n")).first()[0] or 0)
    often = F.col("n") * FREQUENT >= total
    frequent = np.array(sorted(map(tuple, counts.where(often).collect())), np.int64).reshape(-1, 2)

    known = aligned.select("row", "same", "same_n", "links", "links_n").mapInArrow(
        _with_known_counts(same, aligner.identity, best, frequent[:, 0], frequent[:, 1]),
        "row long, n_best long, count_sum long, links array<long>, links_n array<long>",
    )
    known = saved(known, "token-sums")
    highest = spark.createDataFrame([(i, int(n)) for i, n in enumerate(best) if n], "second long, highest long")
    rare = counts.where(~often).withColumn("second", second).join(F.broadcast(highest), "second").select("links", "n", "highest")
    asked = known.select("row", F.explode(F.arrays_zip("links", "links_n")).alias("x")).select("row", "x.links", "x.links_n")
    found = asked.join(rare, "links").select(
        "row", F.when(F.col("n") == F.col("highest"), F.col("links_n")).otherwise(0).alias("n_best"), (F.col("links_n") * F.col("n")).alias("count_sum")
    )
    sums = found.union(known.select("row", "n_best", "count_sum"))
    return sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``n_best``, ``count_sum`` and ``groups_sha256``, the digest of its
    groups as text (empty without tokens). See :func:`align_tokens` and
    :func:`link_statistics`. An empty table gives no rows."""
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokens(docs, byte_level, pieces).withColumn("groups_sha256", digest).drop("groups")
    aligned = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    facts = aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "groups_sha256")
    return facts.join(link_statistics(aligned, byte_level, pieces), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def align_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align a byte-level tokenizer and one of word pieces over all documents.
    ``tokenizers`` is the folder of their files, by default that in TOKENIZER_DIR."""
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return aligned_documents(docs, f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")
