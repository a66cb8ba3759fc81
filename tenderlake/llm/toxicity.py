"""Score texts for toxicity after undoing obfuscated spelling.

Insults are often written as ``1d10t``, ``i d i o t`` or ``idiooot`` to pass
word filters. A noisy-channel decoder restores them: every suspicious stretch
becomes a lattice of the letters its characters may stand for, where blanks may
be dropped and repeated letters merged, and Viterbi search picks the path that
is likeliest under a character model of the corpus. A logistic classifier then
scores the words of the restored text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.logistic import fit_logistic
from tenderlake.llm.prints import blocks, utf8
from tenderlake.llm.rows import ROW, carried, few_at_a_time, texts_of

#: Letters that a character may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t",
}
#: Log-probabilities of the channel: a letter written as another character, a
#: separator put between letters, a separator that ends a word, a letter repeated.
REPLACED, SPACED, ENDED, REPEATED = -2.0, -0.5, -3.0, -1.0
#: Labelled documents to learn from, and words and stems whose weights are learned.
SAMPLE, WORDS = 10_000, 400
#: A word gets a weight if its count among toxic texts is as surprising as this
#: chi-square value.
SURPRISING = 12
#: Inverse variance expected of the weights.
PENALTY = 0.1

#: Lengths of the beginnings that stand for a longer word's stem.
STEMS = (4, 5, 6, 7)

_CODES = np.zeros(256, np.int64)
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)
_WORD = re.compile(r"[^\W\d_]+")
_ODD = r"0-9@$!|+"
_ANY = f"[a-z{_ODD}]"
_SUSPICIOUS = re.compile(
    rf"(?P<apart>(?<![^\W_]){_ANY}(?:(?:[^\w{_ODD}]|_)++{_ANY}){{2,}}(?![^\W_]))"  # letters set apart
    rf"|(?<!{_ANY})(?=[a-z]*+[{_ODD}])(?=[{_ODD}]*+[a-z]){_ANY}++"  # letters and substitutes
    rf"|(?<!{_ANY})[@$!|+]{{2,}}+(?!{_ANY})"  # signs only
    r"|([a-z])\2\2|(?<![a-z])(?:([a-z])\3){2,}(?![a-z])"  # letters repeated
)
#: A word in which every letter is repeated.
_DOUBLED = re.compile(r"(?:(.)\1+){2,}")
#: Substitutes that may also be signs between letters, and those that may end a sentence.
_SIGNS, _ENDS = "@$!|+", "!+"
_PART = re.compile(rf"[a-z{_ODD}*_.-]*")


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of letter triples; everything but A-Z counts as a word's edge."""
    total = np.zeros(27**3, np.int64)
    for batch in batches:
        texts = utf8(batch["text"])
        for low, high in blocks(texts):
            codes = _CODES[np.frombuffer(b"  " + b"  ".join(texts[low:high]) + b" ", np.uint8)]
            total += np.bincount(codes[:-2] * 729 + codes[1:-1] * 27 + codes[2:], minlength=27**3)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], names=["triple", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each letter after two others, counted over all texts."""
    counts = np.zeros(27**3)
    found = docs.select("text").mapInArrow(_counted, "triple int, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    for row in found.collect():
        counts[row.triple] = row.n
    triples = counts.reshape(27, 27, 27)
    pairs = triples.sum(axis=0) + 0.5
    backing = pairs / pairs.sum(axis=1, keepdims=True)
    return np.log((triples + 20 * backing) / (triples.sum(axis=2, keepdims=True) + 20))


class Decoder:
    """Restores stretches of obfuscated spelling under a character model."""

    def __init__(self, model: np.ndarray) -> None:
        self._model = model.tolist()
        self.restored = lru_cache(maxsize=50_000)(self._restored)

    def _restored(self, stretch: str) -> str:
        """The likeliest text behind ``stretch``, by Viterbi search over the last two letters."""
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        # Runs of two are merged only if all letters are repeated: many words have a double letter.
        doubled = _DOUBLED.fullmatch(stretch) is not None
        merge = [k > 0 and stretch[k - 1] == c and (doubled or c * 3 in stretch[max(0, k - 2) : k + 3]) for k, c in enumerate(stretch)]
        # A sign at every second place may separate letters.
        between = [c in _SIGNS and 0 < k < len(stretch) - 1 and c in (stretch[k - 2 : k - 1], stretch[k + 2 : k + 3]) for k, c in enumerate(stretch)]
        for char, merges, separates in zip(stretch, merge, between, strict=True):
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}

            def offer(state: tuple[int, int], score: float, path: tuple | None, after=after) -> None:
                if state not in after or after[state][0] < score:
                    after[state] = (score, path)

            letters = STANDS_FOR.get(char, char if "a" <= char <= "z" else "")
            cost = 0.0 if char in letters else REPLACED
            for (one, two), (score, path) in paths.items():
                for letter in letters:
                    code = ord(letter) - 96
                    offer((two, code), score + cost + self._model[one][two][code], (letter, path))
                    if merges and code == two:
                        offer((one, two), score + cost + REPEATED, path)
                if not letters or separates:
                    offer((one, two), score + SPACED, path)
                if not letters or separates or char in _ENDS:
                    offer((two, 0), score + ENDED + self._model[one][two][0], (" ", path))
            paths = after
        _, path = max((score + self._model[a][b][0], path) for (a, b), (score, path) in paths.items())
        out = []
        while path:
            out.append(path[0])
            path = path[1]
        return "".join(reversed(out))

    def words(self, text: str) -> set[str]:
        """The words of a text in lower case, with those behind suspicious
        stretches, and their stems, marked by a hyphen."""
        text = text.lower()
        words, end = set(_WORD.findall(text)), 0
        for found in _SUSPICIOUS.finditer(text):
            if found.end() <= end:
                continue
            begin = found.start()
            if not found["apart"]:
                while begin > end and _PART.match(text[begin - 1]).end():
                    begin -= 1
            end = max(found.end(), _PART.match(text, found.start()).end())
            restored = self.restored(text[begin:end].strip("*_.-")).split()
            # Letters set apart may follow a word that is one letter itself.
            words.update(restored, (w[1:] for w in restored if found["apart"] and w[0] in "ai"))
        return words | {f"{w[:n]}-" for w in words for n in STEMS if len(w) > n}


class Model(NamedTuple):
    """What scoring needs: the character model, and the words' weights and constant."""

    characters: np.ndarray
    weights: dict[str, float]
    constant: float


def _sample_words(model: np.ndarray):
    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(model)
        for batch in batches:
            found = [sorted(decoder.words(t or "")) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["toxic"], pa.array(found, pa.list_(pa.string()))], names=["doc", "toxic", "words"])

    return words


def held_out(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether a document is kept from learning, by its id. A NULL id is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(True))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, words: int = WORDS) -> Model:
    """Learn from labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; NULL is no label). At most
    ``sample`` documents are used, chosen by a hash of their id; equal texts
    count once. The ``words`` that tell the classes apart best get weights. The
    character model is counted over all of ``docs``.
    """
    characters = character_model(few_at_a_time(docs))
    chosen = (
        labels.where(~held_out("doc_id", 5, 0) & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy(F.xxhash64("text").alias("doc"))
    texts = texts.agg(F.max(F.struct("toxic", "text")).alias("row")).select("doc", "row.text", F.col("row.toxic").cast("int").alias("toxic"))
    found = texts.select("doc", "toxic", "text").mapInArrow(_sample_words(characters), "doc long, toxic int, words array<string>").persist()
    toxic, n = found.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < toxic < n:
        found.unpersist()
        return Model(characters, {}, 20.0 if toxic else -20.0)
    share = toxic / n
    counts = found.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("hits"))
    surprise = (F.col("hits") - F.col("n") * share) ** 2 / (F.col("n") * share * (1 - share))
    best = [r.word for r in counts.where(surprise >= SURPRISING).orderBy(surprise.desc(), "word").limit(words).collect()]
    rows = found.select("toxic", F.array_intersect("words", F.array(*[F.lit(w) for w in best]).cast("array<string>")).alias("words")).collect()
    found.unpersist()
    place = {w: k for k, w in enumerate(best)}
    features = np.zeros((len(rows), len(best)), np.float32)
    for k, row in enumerate(rows):
        features[k, [place[w] for w in row.words]] = 1
    weights = fit_logistic(features, np.array([r.toxic for r in rows], float), PENALTY)
    return Model(characters, dict(zip(best, weights[:-1].tolist(), strict=True)), float(weights[-1]))


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """The input rows as a struct, with ``score`` from 0 to 1: the probability
    that a text is toxic. NULL and empty texts get the score of no words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        characters, weights, constant = shared.value
        decoder, known = Decoder(characters), frozenset(weights)
        for batch in batches:
            sums = [constant + sum(weights[w] for w in sorted(known & decoder.words(t or ""))) for t in texts_of(batch).to_pylist()]
            scores = [1 / (1 + math.exp(-max(-500.0, min(500.0, s)))) for s in sums]
            yield pa.RecordBatch.from_arrays([batch[ROW], pa.array(scores, pa.float64())], names=[ROW, "score"])

    rows = carried(docs)
    return rows.mapInArrow(score, rows.withColumn("score", F.lit(0.0)).schema)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    # The text itself is not needed once it is scored.
    return toxicity_scores(docs, model).select(
        f"{ROW}.doc_id", held_out(f"{ROW}.doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
