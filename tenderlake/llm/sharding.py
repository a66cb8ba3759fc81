"""Pack documents into shards by best-fit-decreasing bin packing.

Documents of one group (by default, equal texts) stay in one shard. Groups
sorted by size, largest first, enter the shard with the least room that still
fits them; a balanced tree of the open shards finds it. To fill a given number
of shards evenly, the smallest capacity at which the groups fit is searched.

Only large groups are packed one by one: those above a fixed share of a shard,
of which there is a bounded number whatever the input. All smaller groups are
dealt into bundles by hash first, a fixed number for each shard, and bundles
are packed like groups.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.llm.rows import ROW, carried

#: Groups above a shard's size divided by this are packed by themselves.
LARGE = 256
#: Bundles of small groups for each shard.
BUNDLES = 64
#: Rows of a shard that are numbered together.
LANE_ROWS = 20_000


class RoomTree:
    """A balanced search tree (treap) of shards by their free room."""

    def __init__(self, seed: int = 1) -> None:
        self._root: list | None = None
        self._random = random.Random(seed)

    def add(self, key: tuple[int, int]) -> None:
        below, above = self._split(self._root, key)
        self._root = self._join(self._join(below, [key, self._random.random(), None, None]), above)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the entry with the least room of at least ``size``."""
        node, best = self._root, None
        while node:
            if node[0] >= (size, -1):
                best, node = node[0], node[2]
            else:
                node = node[3]
        if best:
            below, rest = self._split(self._root, best)
            _, above = self._split(rest, (best[0], best[1] + 1))
            self._root = self._join(below, above)
        return best

    def _split(self, node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        """Entries below ``key``, and the others."""
        if not node:
            return None, None
        if node[0] < key:
            node[3], rest = self._split(node[3], key)
            return node, rest
        rest, node[2] = self._split(node[2], key)
        return rest, node

    def _join(self, below: list | None, above: list | None) -> list | None:
        if not below or not above:
            return below or above
        if below[1] > above[1]:
            below[3] = self._join(below[3], above)
            return below
        above[2] = self._join(below, above[2])
        return above


def best_fit(sizes: list[int], capacity: int, most: int | None = None) -> list[int] | None:
    """The bin of each item; ``sizes`` are in decreasing order. A new bin is
    opened only if no open one fits. None if an item exceeds the capacity or
    more than ``most`` bins are needed."""
    tree, bins, out = RoomTree(), 0, []
    for size in sizes:
        found = tree.take_tightest(size)
        if not found:
            if size > capacity or bins == most:
                return None
            found, bins = (capacity, bins), bins + 1
        out.append(found[1])
        tree.add((found[0] - size, found[1]))
    return out


def fill_evenly(sizes: list[int], shards: int) -> list[int]:
    """Pack items, largest first, into ``shards`` bins of the smallest capacity
    that a search to a ten-thousandth finds."""
    if not sizes:
        return []
    low = max(-(-sum(sizes) // shards), sizes[0])
    high, best = low, None
    while best is None:
        best = best_fit(sizes, high, shards)
        high += 0 if best else max(1, high // 50)
    while high - low > max(1, low // 10_000):
        middle = (low + high) // 2
        found = best_fit(sizes, middle, shards)
        low, high, best = (low, middle, found) if found else (middle, high, best)
    return best


def sharded_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Put documents into ``shards`` shards of nearly equal bytes.

    ``docs`` has ``doc_id`` and ``text``. A document's size is its UTF-8 bytes
    (NULL: none) plus 16. Returns the input rows as a struct with ``size``,
    ``shard`` and ``slot``, the row's place in its shard, gapless from 0. Equal
    texts share a shard (NULL texts count as equal); only a group larger than a
    whole shard is split, into as few parts as the shard size allows.
    """
    spark = docs.sparkSession
    rows = carried(
        docs,
        size=F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16,
        group=F.xxhash64("text"),
        doc=F.xxhash64("doc_id", "text"),
    )
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    total, count = groups.agg(F.sum("bytes"), F.sum("n")).first()
    room = max(1, (total or 0) // shards)
    # At most shards * LARGE groups can be this large, so they fit a broadcast.
    parts = F.when(F.col("bytes") > room, F.floor(F.col("bytes") * 1.25 / room) + 1).otherwise(1)
    large = groups.where(F.col("bytes") * LARGE > room).select("group", parts.cast("long").alias("parts"))
    units = rows.join(F.broadcast(large), "group", "left").select(
        ROW,
        "size",
        "doc",
        F.when(F.col("parts").isNull(), F.pmod("group", F.lit(shards * BUNDLES))).otherwise(F.col("group")).alias("unit"),
        F.coalesce(F.pmod("doc", "parts"), F.lit(-1)).alias("part"),
    )
    # One entry for each large group's part and each bundle: a bounded number.
    sizes = units.groupBy("unit", "part").agg(F.sum("size").alias("bytes")).collect()
    sizes.sort(key=lambda u: (-u.bytes, u.unit, u.part))
    found = zip(sizes, fill_evenly([u.bytes for u in sizes], shards), strict=True)
    chosen = spark.createDataFrame([(u.unit, u.part, shard) for u, shard in found], "unit long, part long, shard int")
    lanes = max(8, (count or 0) // (shards * LANE_ROWS))
    placed = units.join(F.broadcast(chosen), ["unit", "part"]).withColumn("lane", F.pmod(F.hash("doc"), F.lit(lanes)))
    ahead = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "lane").count().select(
        "shard", "lane", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("offset")
    )
    in_lane = F.row_number().over(Window.partitionBy("shard", "lane").orderBy("doc"))
    return placed.join(offsets, ["shard", "lane"]).select(ROW, "size", "shard", (F.col("offset") + in_lane - 1).alias("slot"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard, and the place in it, of every document, in 40 shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return sharded_documents(docs).select(
        f"{ROW}.doc_id",
        "size",
        F.crc32(F.coalesce(f"{ROW}.text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
