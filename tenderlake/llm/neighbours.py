"""Approximate nearest neighbours over learned partitions.

A sample's neighbour graph is cut into balanced parts with few edges between
them, so that neighbours mostly share a part. A small softmax classifier learns
to tell the part from the vector; it sends every vector of the table to its
likeliest part and every query to several. Distances to all vectors of these
parts are then computed exactly.

Queries are handled in blocks of bounded size that every task gets; vectors are
read where they lie and never shuffled. A task keeps the nearest few for each
query, so only these move.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors that the partition is learned from, and edges of each in their graph.
SAMPLE, EDGES = 6_000, 10
#: Parts, and the share of neighbours that the parts searched for a query hold.
PARTS, RECALL = 64, 0.94
#: Queries that are searched for in one pass over the vectors.
QUERIES = 20_000


def neighbour_graph(vectors: np.ndarray, edges: int = EDGES) -> np.ndarray:
    """The nearest vectors of each, by brute force."""
    length, out = (vectors**2).sum(axis=1), []
    for low in range(0, len(vectors), 1000):
        distance = length - 2 * vectors[low : low + 1000] @ vectors.T
        distance[np.arange(len(distance)), np.arange(low, low + len(distance))] = np.inf
        out.append(np.argpartition(distance, min(edges, len(vectors) - 1), axis=1)[:, :edges])
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, parts: int) -> np.ndarray:
    """Cut a graph into ``parts`` (a power of two) parts of equal size.

    Each cut is spectral: values that start at random are averaged over
    neighbours until they vary slowly along the graph, then split at the median.
    """
    part, random = np.zeros(len(graph), np.int64), np.random.default_rng(3)
    one, two = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    for _ in range(parts.bit_length() - 1):
        inside = part[one] == part[two]
        a, b = np.concatenate([one[inside], two[inside]]), np.concatenate([two[inside], one[inside]])
        degree = np.bincount(a, minlength=len(part)) + 1
        size = np.bincount(part)
        value = random.standard_normal(len(part))
        for _ in range(60):
            value = (value + np.bincount(a, value[b], minlength=len(part))) / degree
            value -= (np.bincount(part, value) / size)[part]
            value /= np.sqrt(np.bincount(part, value**2) / size)[part] + 1e-12
        order = np.lexsort((value, part))
        rank = np.arange(len(part)) - np.repeat(np.cumsum(size) - size, size)
        upper = np.empty(len(part), np.int64)
        upper[order] = 2 * rank >= np.repeat(size, size)
        part = 2 * part + upper
    return part


class Router(NamedTuple):
    """A softmax classifier from vectors to parts."""

    mean: np.ndarray
    weights: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.weights[:-1] + self.weights[-1]


def learn_router(vectors: np.ndarray, parts: int = PARTS, recall: float = RECALL, steps: int = 150) -> tuple[Router, int]:
    """Partition a sample of vectors and learn to tell the parts. Returns also how
    many parts a query must search to find ``recall`` of its neighbours, as seen
    in the sample: few where vectors cluster, many where they don't."""
    graph = neighbour_graph(vectors)
    part = balanced_parts(graph, parts)
    mean, known = vectors.mean(axis=0), np.eye(parts)[part]
    spread = np.abs(vectors - mean).mean() + 1e-12
    x = np.column_stack([(vectors - mean) / spread, np.ones(len(vectors))])
    weights, square = np.zeros((x.shape[1], parts)), np.full((x.shape[1], parts), 1e-8)
    for _ in range(steps):
        p = np.exp((z := x @ weights) - z.max(axis=1, keepdims=True))
        gradient = x.T @ (p / p.sum(axis=1, keepdims=True) - known) / len(x) + 1e-4 * weights
        square += gradient**2
        weights -= 0.3 * gradient / np.sqrt(square)
    weights[:-1] /= spread
    router = Router(mean, weights)
    scores = router.logits(vectors)
    own, place = scores.argmax(axis=1), np.argsort(np.argsort(-scores, axis=1), axis=1)
    needed = np.sort(np.take_along_axis(place, own[graph], axis=1), axis=None)
    return router, int(needed[int(recall * (len(needed) - 1))]) + 1 if len(needed) else parts


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1)


def _nearest(queries: pa.RecordBatch, probed: np.ndarray, router: Router, k: int):
    """Search the vectors of one task for the ``k`` nearest of each query."""
    points, own = _vectors(queries), queries["vec_id"].to_numpy()

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance, ids = np.full((len(points), k), np.inf), np.full((len(points), k), np.iinfo(np.int64).max)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, numbers = _vectors(batch), batch["vec_id"].to_numpy()
            part = router.logits(vectors).argmax(axis=1)
            for p in np.unique(part):
                here, asked = np.flatnonzero(part == p), np.flatnonzero(probed[:, p])
                step = max(1, 2_000_000 // (len(here) * points.shape[1]))
                for q in (asked[n : n + step] for n in range(0, len(asked), step)):
                    far = np.sqrt(((points[q][:, None] - vectors[here][None]) ** 2).sum(axis=2))
                    far[own[q][:, None] == numbers[here][None]] = np.inf
                    far = np.concatenate([distance[q], far], axis=1)
                    name = np.concatenate([ids[q], np.broadcast_to(numbers[here], (len(q), len(here)))], axis=1)
                    best = np.lexsort((name, far))[:, :k]
                    distance[q], ids[q] = np.take_along_axis(far, best, 1), np.take_along_axis(name, best, 1)
        found = np.isfinite(distance)
        columns = [np.repeat(own, found.sum(axis=1)), ids[found], distance[found]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return search


def _part_sizes(router: Router, parts: int):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(parts, np.int64)
        for batch in batches:
            if batch.num_rows:
                sizes += np.bincount(router.logits(_vectors(batch)).argmax(axis=1), minlength=parts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts)), pa.array(sizes)], names=["part", "n"])

    return count


def _query_blocks(queries: DataFrame, size: int) -> Iterator[pa.RecordBatch]:
    rows: list[tuple[int, list[float]]] = []
    for row in queries.toLocalIterator():
        rows.append((row.vec_id, row.vector))
        if len(rows) == size:
            yield _as_batch(rows)
            rows = []
    if rows:
        yield _as_batch(rows)


def _as_batch(rows: list[tuple[int, list[float]]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows], pa.list_(pa.float64()))], names=["vec_id", "vector"])


def nearest_neighbours(
    table: DataFrame, is_query: str, k: int = 10, parts: int = PARTS, recall: float = RECALL, sample: int = SAMPLE
) -> DataFrame:
    """The nearest vectors, by Euclidean distance, of each row that ``is_query`` (SQL) selects.

    ``table`` has ``vec_id`` and ``embedding``. Rows with a NULL id, or whose
    vector is NULL, empty, zero, holds a NULL or non-finite component or has
    another length than most, take no part. Repeated ids count once as queries.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    distance; equal distances go by the smaller id. All vectors are indexed;
    the partition is learned from ``sample`` of them. A query searches as
    many of the ``parts`` parts, likeliest first, as ``recall`` needs, and more
    while these hold under ``k`` vectors besides itself. ``parts`` is a power of two.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = table.select("vec_id", vector.alias("vector")).where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
    none = table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if not length:
        return none
    rows = rows.where(F.size("vector") == length.length)
    chosen = np.array([r.vector for r in rows.orderBy(F.xxhash64("vector"), "vec_id").limit(sample).collect()])
    parts = min(parts, 1 << max(0, (len(chosen) // 100).bit_length() - 1))
    router, probes = learn_router(chosen, parts, recall)
    counts = rows.mapInArrow(_part_sizes(router, parts), "part long, n long").groupBy("part").agg(F.sum("n").alias("n")).collect()
    sizes = np.zeros(parts)
    for row in counts:
        sizes[row.part] = row.n
    found = none.drop("rank")
    for block in _query_blocks(rows.where(is_query).dropDuplicates(["vec_id"]), QUERIES):
        order = np.argsort(-router.logits(_vectors(block)), axis=1)
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        probed = np.zeros(order.shape, bool)
        np.put_along_axis(probed, order, (np.arange(parts) < probes) | (before < k + 1), axis=1)
        found = found.union(rows.mapInArrow(_nearest(block, probed, router, k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 100 = 0")
