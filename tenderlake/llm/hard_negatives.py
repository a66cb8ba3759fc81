"""Mine hard negatives: rows of another label that score almost as high as a positive.

Scores are inner products. A vector is cut into segments, and for each segment its
mean and its deviation from the mean are stored. The products of two vectors' means,
plus or minus the products of their deviations, bound the score. Pairs that such
bounds rule out are dropped, first with one segment for the whole vector, then with
more and shorter ones; only the pairs left over are scored exactly.

Anchors and rows meet in blocks of bounded size. A task keeps the best few rows for
each anchor, so only these are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.llm.rows import saved

#: Vectors in a block, and numbers of segments, from coarse to fine.
BLOCK, SEGMENTS = 2_048, (1, 4, 16)
_NONE = np.iinfo(np.int64).min
_PACKED = "size int, ids binary, labels binary, vectors binary, summaries binary, low binary, high binary"


def summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that products of rows add up to bounds."""
    cuts = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    length = np.diff(cuts)
    mean = np.add.reduceat(vectors, cuts[:-1], axis=1) / length
    rest = vectors - np.repeat(mean, length, axis=1)
    return np.hstack([mean * np.sqrt(length), np.sqrt(np.add.reduceat(rest**2, cuts[:-1], axis=1))])


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors of equal length, each as one row."""
    for batch in batches:
        size = pc.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
        for length in np.unique(size):
            where = np.flatnonzero(size == length)
            for low in range(0, len(where), BLOCK):
                part = batch.take(pa.array(where[low : low + BLOCK]))
                vectors = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
                summaries = np.hstack([summary(vectors.astype(float), n) for n in SEGMENTS])
                limits = [part[c].flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("low", "high")]
                values = [part["vec_id"].to_numpy(), part["label"].to_numpy(), vectors.astype(np.int64), summaries, *limits]
                names = [c.split()[0] for c in _PACKED.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array([part.num_rows], pa.int32()), *(pa.array([v.tobytes()]) for v in values)], names=names)


class Block:
    """Vectors with their ids, labels and segment summaries. Anchors also have score limits."""

    def __init__(self, row: dict, prefix: str) -> None:
        read = lambda name, kind: np.frombuffer(row[prefix + name], kind)
        n = row[f"{prefix}size"]
        self.ids, self.labels = read("ids", np.int64), read("labels", np.int64)
        self.vectors, self.low, self.high = (read(c, np.int64).reshape(n, -1) for c in ("vectors", "low", "high"))
        both, at = read("summaries", float).reshape(n, -1), 0
        self.summaries = []
        for segments in SEGMENTS:
            width = min(segments, self.vectors.shape[1])
            self.summaries.append((both[:, at : at + width], both[:, at + width : at + 2 * width]))
            at += 2 * width
        #: Whether floating-point products are exact.
        self.largest = float(np.abs(self.vectors).max(initial=0))


def possible(anchors: Block, rows: Block, pairs: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Which of ``pairs`` (anchors by rows) may score from ``least`` to ``most`` of the anchor."""
    pairs = pairs.copy()
    for (mean_a, rest_a), (mean_b, rest_b) in zip(anchors.summaries, rows.summaries):
        a, b = np.flatnonzero(pairs.any(axis=1)), np.flatnonzero(pairs.any(axis=0))
        middle, spread = mean_a[a] @ mean_b[b].T, rest_a[a] @ rest_b[b].T
        spread += 0.5 + 1e-9 * (np.abs(middle) + spread)  # more than rounding takes
        pairs[np.ix_(a, b)] &= (middle + spread >= least[a, None]) & (middle - spread <= most[a, None])
    return pairs


def scores(anchors: Block, rows: Block, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of some anchors and rows."""
    one, two = anchors.vectors[a], rows.vectors[b]
    if anchors.largest * rows.largest * max(1, one.shape[1]) < 2**53:
        return (one.astype(float) @ two.T.astype(float)).astype(np.int64)
    return one @ two.T


class Best:
    """The best rows found for each anchor of a block, between each pair of its limits."""

    def __init__(self, anchors: Block, k: int) -> None:
        self.anchors, self.k = anchors, k
        shape = (*anchors.low.shape, k)
        self.scores, self.ids = np.full(shape, _NONE), np.full(shape, np.iinfo(np.int64).max)

    def add(self, rows: Block, same_label: bool) -> None:
        anchors = self.anchors
        if rows.vectors.shape[1] != anchors.vectors.shape[1]:
            return
        pairs = ((anchors.labels[:, None] == rows.labels) == same_label) & (anchors.ids[:, None] != rows.ids)
        least = np.maximum(anchors.low, self.scores[:, :, -1])
        pairs = possible(anchors, rows, pairs, least.min(axis=1), anchors.high.max(axis=1))
        a, b = np.flatnonzero(pairs.any(axis=1)), np.flatnonzero(pairs.any(axis=0))
        if not len(a):
            return
        exact = np.where(pairs[np.ix_(a, b)], scores(anchors, rows, a, b), _NONE)
        for n in range(anchors.low.shape[1]):
            found = np.where((exact >= least[a, n, None]) & (exact <= anchors.high[a, n, None]), exact, _NONE)
            both = np.hstack([self.scores[a, n], found])
            ids = np.hstack([self.ids[a, n], np.broadcast_to(rows.ids[b], found.shape)])
            # Rows below the k-th best need no sorting; equal scores go by id.
            last = np.partition(both, -self.k, axis=1)[:, -self.k]
            place, at = np.nonzero((both >= last[:, None]) & (both != _NONE))
            order = np.lexsort((ids[place, at], -both[place, at], place))
            place, at = place[order], at[order]
            rank = np.arange(len(place)) - np.searchsorted(place, place)
            keep = rank < self.k
            self.scores[a[place[keep]], n, rank[keep]] = both[place[keep], at[keep]]
            self.ids[a[place[keep]], n, rank[keep]] = ids[place[keep], at[keep]]

    def table(self) -> pa.RecordBatch:
        a, n, k = np.nonzero(self.scores != _NONE)
        columns = [self.anchors.ids[a], n, self.ids[a, n, k], self.scores[a, n, k]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "limit", "vec_id", "score"])


def _searched(k: int, same_label: bool):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, held = None, None
        for batch in batches:
            for n in range(batch.num_rows):
                row = batch.slice(n, 1).to_pylist()[0]
                if row["a_ids"] != held:
                    if best is not None:
                        yield best.table()
                    best, held = Best(Block(row, "a_"), k), row["a_ids"]
                best.add(Block(row, ""), same_label)
        if best is not None:
            yield best.table()

    return search


def best_rows(anchors: DataFrame, blocks: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each anchor and each pair of its limits (``low`` and ``high``, both included),
    the ``k`` best other rows with the same or another label: ``anchor_id``, ``limit``
    (number of the pair), ``rank``, ``vec_id`` and ``score``. ``blocks`` are packed rows."""
    asked = anchors.mapInArrow(_packed, _PACKED)
    # Blocks of the stated anchors against blocks of all rows: every pair of blocks is one row.
    pairs = asked.select([F.col(c).alias(f"a_{c}") for c in asked.columns]).crossJoin(blocks)
    found = pairs.mapInArrow(_searched(k, same_label), "anchor_id long, limit long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "limit").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers.
    ``is_anchor`` (SQL) selects the anchors. An anchor's positives are the best other
    rows of its label. A row of another label is a hard negative of a positive if its
    score is from ``least`` to ``most`` percent of the positive's. Higher scores come
    first, then smaller ids. Rows with a NULL in any of the three columns or in the
    vector take no part; vectors are compared with those of equal length. Repeated
    rows each count as a row, but an id is an anchor once (with its greatest vector)
    and never its own partner. Products must fit 64 bits. Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``; an anchor without positives or negatives has no rows.
    """
    usable = F.expr("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL)")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")).where(usable)
    any_score = {"low": F.array(F.lit(_NONE + 1)), "high": F.array(F.lit(np.iinfo(np.int64).max))}
    rows = rows.withColumns(any_score)
    blocks = saved(rows.mapInArrow(_packed, _PACKED), "vector-blocks")
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.max(F.struct("vector", "label", "low", "high")).alias("x")).select("vec_id", "x.*")
    anchors = saved(anchors, "anchors")

    nearest = F.sort_array(F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score"))).alias("positives")
    found = saved(best_rows(anchors, blocks, positives, True).groupBy(F.col("anchor_id").alias("vec_id")).agg(nearest), "positives")
    # Whole numbers n with least * p <= 100 * n <= most * p. Anchors with fewer positives get empty limits.
    floor = lambda product: f"(({product}) - pmod({product}, 100)) div 100"
    bounds = {"low": f"coalesce(-({floor(f'-{least} * x.score')}), 1)", "high": f"coalesce({floor(f'{most} * x.score')}, 0)"}
    places = f"transform(sequence(0, {positives - 1}), k -> get(positives, k))"
    limits = {c: F.expr(f"transform({places}, x -> {e})").cast("array<long>") for c, e in bounds.items()}
    asked = anchors.drop("low", "high").join(found, "vec_id").withColumns(limits)
    hard = best_rows(asked.drop("positives"), blocks, negatives, False)
    own = found.select(F.col("vec_id").alias("anchor_id"), F.posexplode("positives").alias("limit", "p"))
    return hard.join(own, ["anchor_id", "limit"]).select(
        "anchor_id", F.col("p.id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("p.score").alias("positive_score"), F.col("score").alias("negative_score"),
    )


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, on components in steps of 1/256.
    Every seventh vector carries the next label, as a source of label noise."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return hard_negatives(
        table.where(usable).select(
            "vec_id",
            F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"),
        ),
        "vec_id % 50 = 0",
    )
