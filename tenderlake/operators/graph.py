"""Graph algorithms on edge DataFrames, as iterative Spark jobs.

Both algorithms number the nodes first, keep one row per node or edge and iterate
joins and aggregations over the numbers, which are much shorter than the texts.
Rounds are checkpointed to the shared checkpoint folder, which cuts the lineage
(plans stay small, and a lost executor costs at most a few rounds, not the whole
history): every round for components, every tenth for PageRank, whose rounds in
between are cached. Aggregations combine partially before the shuffle and adaptive
execution splits the join partitions of hub nodes (the central purchasing body links
to a large share of all bidders).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.sources.storage import shared_root, stored

# Rounds between checkpoints; rounds in between are cached in memory.
CHECKPOINT_EVERY = 10


def _keep(df: DataFrame, round_no: int) -> DataFrame:
    """Cache a round's result; every ``CHECKPOINT_EVERY`` rounds write it to
    the checkpoint folder instead, which cuts the lineage."""
    if round_no % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1:
        return df.checkpoint()
    return df.persist()


def _numbered(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes with a number each (``node``, ``id``), and the edges between numbers."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    # Stored, as the numbers would change if they were computed again.
    nodes = stored(ends.withColumn("id", F.monotonically_increasing_id()), "nodes")
    for end in ("src", "dst"):
        edges = edges.join(nodes.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("id", end)
    return nodes, edges


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(
        edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    )
    return both.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node of an undirected graph (``src``, ``dst`` text
    columns) with the smallest node of its connected component.

    Min-label propagation over node numbers: each round a node takes the smallest
    label among itself and its neighbours, then jumps to its label's label (pointer
    jumping), which shortens long chains geometrically. Stops when no label
    changes. Returns ``node``, ``component``.
    """
    shared_root(edges.sparkSession)
    nodes, numbered = _numbered(edges.select("src", "dst"))
    adj = _undirected(numbered).checkpoint()
    labels = nodes.select(F.col("id").alias("node"), F.col("id").alias("label"))
    for _ in range(max_rounds):
        offers = adj.join(labels.select(F.col("node").alias("b"), F.col("label").alias("offer")), "b")
        best = offers.groupBy(F.col("a").alias("node")).agg(F.min("offer").alias("offer"))
        step = labels.join(best, "node", "left").select(
            "node",
            F.col("label").alias("old"),
            F.least("label", F.coalesce("offer", "label")).alias("label"),
        )
        hop = step.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        # The previous labels feed this round twice, so the round is always
        # checkpointed; caching alone would let the plan double every round.
        # Each node carries its previous label, so spotting a change is a
        # filter over the checkpoint rather than another join.
        jumped = step.join(hop, "label", "left").select(
            "node", "old", F.least("label", F.coalesce("hop", "label")).alias("label")
        ).checkpoint()
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("node", "label")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    named = nodes.join(labels.withColumnRenamed("node", "id"), "id").select("node", "label")
    smallest = named.groupBy("label").agg(F.min("node").alias("component"))
    return named.join(smallest, "label").select("node", "component")


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_rounds: int = 500,
) -> DataFrame:
    """PageRank of an undirected weighted graph (``src``, ``dst``, ``w``).

    A walker at ``u`` moves to ``v`` with probability ``w(u,v) / W(u)`` and
    teleports uniformly with probability ``1 - damping``; every node has an
    edge, so there are no dangling nodes and the scores sum to 1. Iterates
    until the L1 change of the scores is below ``tol``. Returns ``node``,
    ``score``.

    Edges go both ways, so all eigenvalues of a step are real and at most ``damping``
    in size. Chebyshev's iteration, which mixes each step with the scores before the
    last, then needs about a quarter of the steps at a damping of 0.85.
    """
    spark = edges.sparkSession
    shared_root(spark)
    names, numbered = _numbered(edges.select("src", "dst", "w"))
    both = numbered.select("src", "dst", "w").unionByName(
        numbered.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w")
    )
    both = both.groupBy("src", "dst").agg(F.sum("w").alias("w")).checkpoint()
    nodes = both.groupBy("src").agg(F.sum("w").alias("total")).checkpoint()
    # Each node also moves to itself without weight, which takes its own scores to the
    # next round: the plan then holds each round once and does not double.
    moves = both.join(nodes, "src").select("src", "dst", (F.col("w") / F.col("total")).alias("p"), F.lit(0.0).alias("own"))
    moves = moves.unionByName(nodes.select("src", F.col("src").alias("dst"), F.lit(0.0).alias("p"), F.lit(1.0).alias("own"))).checkpoint()
    n, grand = nodes.agg(F.count("*"), F.sum("total")).first()
    if not n:
        return names.select("node", F.lit(0.0).alias("score"))
    teleport = (1.0 - damping) / n
    # Start from the teleport mix of the walk's stationary law without
    # teleport, W(u) / sum W (closed form on an undirected graph): far
    # closer to the answer than a uniform start, so fewer rounds are needed.
    start = F.lit(teleport) + F.lit(damping) * F.col("total") / F.lit(grand)
    scores = nodes.select(F.col("src").alias("id"), start.alias("score"), F.lit(0.0).alias("last"))
    weight, kept = 1.0, None
    for round_no in range(max_rounds):
        summed = moves.join(scores.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("p") * F.col("score")).alias("inflow"),
            F.sum(F.col("own") * F.col("score")).alias("score"),
            F.sum(F.col("own") * F.col("last")).alias("last"),
        )
        step = F.lit(teleport) + F.lit(damping) * F.col("inflow")
        new = _keep(
            summed.select("id", (F.lit(weight) * step + F.lit(1.0 - weight) * F.col("last")).alias("score"), F.col("score").alias("last")),
            round_no,
        )
        delta = new.agg(F.sum(F.abs(F.col("score") - F.col("last")))).first()[0]
        if kept is not None:
            kept.unpersist()
        scores = kept = new
        if delta < tol:
            return names.join(scores, "id").select("node", "score")
        weight = 1.0 / (1.0 - damping**2 / (2.0 if round_no == 0 else 4.0) * weight)
    raise RuntimeError(f"scores did not converge to {tol} in {max_rounds} rounds")
