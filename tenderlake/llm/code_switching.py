"""Identify languages in code-switched text with a linear-chain CRF.

Each word gets a language by a conditional random field: what a word looks like
(its beginning, its ending, its byte triples, and itself as an entry of the
lexicon) scores each language, and learned
transitions score each change between neighbouring words. Forward-backward
gives every word's probabilities; their mean over a text scores the text.

Long texts are cut into lanes of equal length that are walked side by side. A
lane is first summed up as a matrix of the weights from each language at its
start to each at its end, so the chain runs unbroken over the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.prints import BASE, U64, Stretches, blocks, mixed, symbol_values, utf8
from tenderlake.llm.rows import ROW, carried, texts_of
from tenderlake.llm.toxicity import held_out

#: Documents of each language to learn from.
SAMPLE = 150
#: Mean number of words between two changes of language in learning, and steps taken.
SWITCH, STEPS = 40, 25
#: Feature weights are kept under prints of this many bits.
BITS = 18
#: Words of a lane.
LANE = 64

_ASCII = re.compile(rb"[A-Za-z]")
_LETTERS = symbol_values()
_LETTERS[65:91] = _LETTERS[97:123]
_LETTERS[:65] = _LETTERS[91:97] = _LETTERS[123:128] = 0


def letter_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of every word made of letters, and the bounds of each text.

    Features are the word, its first two and last three bytes, and its byte
    triples; returned as all numbers in a row, with the word of each.
    """
    symbols = _LETTERS[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    inside = np.zeros(len(symbols) + 1, np.int8)
    inside[1:] = symbols != 0
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    line, n = Stretches(symbols), np.arange(len(starts))
    count = np.maximum(ends - starts - 2, 0)
    word = np.repeat(n, count)
    at = np.arange(len(word)) - np.repeat(np.cumsum(count) - count - starts, count)
    found = [
        line.prints(starts, ends),
        line.prints(starts, np.minimum(starts + 2, ends)) + U64(1),
        line.prints(np.maximum(ends - 3, starts), ends) + U64(2),
        line.prints(at, at + 3) + U64(3),
    ]
    numbers = (mixed(np.concatenate(found) * U64(BASE)) >> U64(64 - BITS)).astype(np.int64)
    return numbers, np.concatenate([n, n, n, word]), bounds


class Lanes:
    """Runs of at most ``LANE`` words of one text, longest first."""

    def __init__(self, bounds: np.ndarray) -> None:
        pieces = -(-np.diff(bounds) // LANE)
        text = np.repeat(np.arange(len(pieces)), pieces)
        piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = bounds[text] + piece * LANE
        lengths = np.minimum(bounds[text + 1] - starts, LANE)
        order = np.argsort(-lengths, kind="stable")
        self.starts = starts[order]
        self.active = [int((lengths > t).sum()) for t in range(int(lengths.max(initial=0)))]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        #: The lanes that are the k-th of their text, and the lanes before them.
        self.later: list[tuple[np.ndarray, np.ndarray]] = []
        by_piece = np.argsort(piece, kind="stable")
        for at in np.split(by_piece, np.flatnonzero(np.diff(piece[by_piece])) + 1)[1:]:
            self.later.append((place[at - 1], place[at]))


def _normal(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=tuple(range(1, values.ndim)), keepdims=True)


def forward_backward(words: np.ndarray, changes: np.ndarray, lanes: Lanes) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward weights of each word, from the weights of the words'
    languages and of the changes between them. Their product gives the probabilities."""
    n, k = len(lanes.starts), len(changes)
    begins, ends = np.full((n, k), 1 / k), np.full((n, k), 1 / k)
    if lanes.later:
        through = np.tile(np.eye(k), (n, 1, 1))
        for t, a in enumerate(lanes.active):
            through[:a] = _normal(through[:a] @ changes * words[lanes.starts[:a] + t][:, None, :])
        for before, after in lanes.later:
            begins[after] = _normal(np.einsum("ni,nij->nj", begins[before], through[before]))
        for before, after in reversed(lanes.later):
            ends[before] = _normal(np.einsum("nij,nj->ni", through[after], ends[after]))
    forward, backward = np.empty_like(words), np.empty_like(words)
    for t, a in enumerate(lanes.active):
        at = lanes.starts[:a] + t
        begins[:a] = forward[at] = _normal(begins[:a] @ changes * words[at])
    for t, a in reversed(list(enumerate(lanes.active))):
        at = lanes.starts[:a] + t
        backward[at] = ends[:a]
        ends[:a] = _normal((words[at] * ends[:a]) @ changes.T)
    return forward, backward


class Model(NamedTuple):
    """Languages, and the weights of features and of changes between languages."""

    languages: list[str]
    features: np.ndarray
    changes: np.ndarray

    def words(self, numbers: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """The weight of each language for each of ``n`` words, 1 for the best."""
        sums = np.column_stack([np.bincount(owner, f[numbers], minlength=n) for f in self.features])
        return np.exp(np.maximum(sums - sums.max(axis=1, keepdims=True), -50)) if n else sums

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The mean probability of each language over the words of each text."""
        numbers, owner, bounds = letter_words(texts)
        words = self.words(numbers, owner, bounds[-1])
        forward, backward = forward_backward(words, np.exp(self.changes), Lanes(bounds))
        sums = np.zeros((len(words) + 1, len(self.languages)))
        np.cumsum(_normal(forward * backward), axis=0, out=sums[1:])
        return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)[:, None]


def fit(texts: list[bytes], languages: list[str]) -> Model:
    """Learn from texts of one language each.

    They are cut into runs of random length, which are shuffled: so the field
    sees changes of language within a text, and learns how rare they are.
    """
    names = sorted(set(languages))
    numbers, owner, bounds = letter_words(texts)
    n, k = int(bounds[-1]), len(names)
    truth = np.repeat([names.index(x) for x in languages], np.diff(bounds))
    random = np.random.default_rng(5)
    runs = np.split(np.arange(n), np.flatnonzero(random.random(n) < 1 / SWITCH))
    order = np.concatenate([runs[i] for i in random.permutation(len(runs))])
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    owner, truth = place[owner], truth[order]
    lanes = Lanes(np.append(np.arange(0, n, LANE), n))
    inner = np.flatnonzero(np.arange(n) % LANE)
    known = np.eye(k)[truth]
    model = Model(names, np.zeros((k, 1 << BITS)), np.zeros((k, k)))
    squares = [np.full_like(model.features, 1e-8), np.full_like(model.changes, 1e-8)]
    for _ in range(STEPS if k > 1 else 0):
        words, changes = model.words(numbers, owner, n), np.exp(model.changes)
        forward, backward = forward_backward(words, changes, lanes)
        missing = known - _normal(forward * backward)
        pairs = _normal(forward[inner - 1][:, :, None] * changes * (words[inner] * backward[inner])[:, None, :])
        gradients = (
            np.stack([np.bincount(numbers, missing[owner, j], minlength=1 << BITS) for j in range(k)]),
            known[inner - 1].T @ known[inner] - pairs.sum(axis=0),
        )
        for weights, gradient, square in zip(model[1:], gradients, squares, strict=True):
            square += gradient**2
            weights += 0.3 * gradient / np.sqrt(square)
    return model


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Learn from documents with a language that are not held out: at most
    ``sample`` of each language, chosen by a hash. None if there are none."""
    known = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & ~held_out("doc_id", 4, 2) & F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    order = F.xxhash64("doc_id", "text")
    rows = []
    for name, n in sorted(counts.items()):
        # Hashes beyond the share that is needed are left out first: else every task would send a whole sample.
        share = min(1.0, (1.5 * sample + 50) / n)
        few = known.where((F.col("lang") == name) & (order <= min(2**63 - 1, int(share * 2**64) - 2**63)))
        rows += few.orderBy(order).limit(sample).collect()
    return fit([r.text.encode() for r in rows], [r.lang for r in rows]) if rows else None


def language_scores(docs: DataFrame, model: Model | None) -> DataFrame:
    """The input rows as a struct, with ``lang_pred`` and ``score``, the mean
    probability of this language over the text's words. NULL texts and those
    without any letter are ``und`` with score 0, and so is all if nothing was learned."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts, found = utf8(texts_of(batch)), []
            for low, high in blocks(texts, 1 << 20) if model else ():
                for text, row in zip(texts[low:high], model.scores(texts[low:high]), strict=True):
                    best = int(row.argmax())
                    letters = _ASCII.search(text) or any(map(str.isalpha, text.decode()))
                    found.append((model.languages[best], min(1.0, float(row[best]))) if letters else ("und", 0.0))
            found = found or [("und", 0.0)] * len(texts)
            yield pa.RecordBatch.from_arrays(
                [batch[ROW], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[ROW, "lang_pred", "score"],
            )

    rows = carried(docs)
    return rows.mapInArrow(score, rows.select(ROW, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a field learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return language_scores(docs.select("doc_id", "text"), learn_languages(docs)).select(
        f"{ROW}.doc_id", held_out(f"{ROW}.doc_id", 4, 2).alias("held_out"), "lang_pred", "score"
    )
