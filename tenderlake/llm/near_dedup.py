"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every document's set of word shingles gets several rows of MinHash labels, one
for each tree of the forest. The more similar two documents are, the longer is
the prefix of labels they share in some tree. Every document of a run with a
common prefix is compared with the run's hub: the one that shares most runs
with others.
Runs are looked at in growing depth, so a crowded region is split further. That
is a fixed number of pairs for each document, however large a group of copies is.

Documents made from one template share text with everyone but are near only to
a few, which need not be their hub. Runs that still hold several groups are
therefore joined exactly: near documents have one of their rarest shingles in
common, and text that the whole crowd shares is not rare.

Signatures drop pairs that are clearly apart; the others are confirmed on their
full shingle sets. Documents with equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.prints import BLANK_SEPARATED_FOLDED, U64, Stretches, Words, blocks, utf8
from tenderlake.llm.rows import carried, stored, unpacked
from tenderlake.operators.graph import connected_components

TREES = 20
LABELS = 8
#: Labels that candidates share at least. A pair of similarity 0.8 shares them
#: in one of the trees with probability 0.99997.
SHARED = 4
#: Shingles are counted in two to this number of buckets.
BUCKET_BITS = 20
#: 64-bit words that hold one bit of each label.
WORDS_OF_BITS = -(-TREES * LABELS // 64)
#: A character of a word.
WORD = r"[^\x20\x09-\x0D]"
_SEEDS = np.random.default_rng(23).integers(1, 1 << 32, (2, TREES * LABELS), dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: list[bytes], shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle prints of each text. A text of fewer words
    than a shingle has one, made of all its words."""
    for low, high in blocks(texts):
        words = Words(texts[low:high], BLANK_SEPARATED_FOLDED)
        line = Stretches(words.prints)
        for begin, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            starts = np.arange(begin, max(end - shingle + 1, min(begin + 1, end)))
            yield np.unique(line.prints(starts, np.minimum(starts + shingle, end)))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash labels of 16 bits for each non-empty set, tree by tree."""
    values = np.concatenate(sets)
    values = (values >> U64(32)).astype(np.uint32) ^ values.astype(np.uint32)
    begins = np.cumsum([0, *map(len, sets)])[:-1]
    out = np.empty((len(sets), TREES * LABELS), ">u2")
    for k, (flip, factor) in enumerate(_SEEDS.T):
        least = np.minimum.reduceat((values ^ flip) * factor, begins)
        out[:, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return out


def _sketched(shingle: int):
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n, nodes, labels = utf8(batch["text"]), [], [], []
            for low, high in blocks(texts):
                sets = list(shingle_sets(texts[low:high], shingle))
                some = [s for s in sets if len(s)]
                found = iter(signatures(some) if some else ())
                for s in sets:
                    n.append(len(s))
                    nodes.append(blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                    labels.append(next(found).tobytes() if len(s) else None)
            columns = [batch["doc_id"], batch["text_key"], pa.array(n, pa.int64()), pa.array(nodes, pa.binary()), pa.array(labels, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "n_shingles", "node", "labels"])

    return sketch


def _with_hubs(members: DataFrame) -> DataFrame:
    """Pairs of each member of a run and the run's hub, for runs of every depth.
    ``members`` has ``node``, ``tree``, ``labels`` and ``count``, the size of
    the widest run. Runs are found by their prefix, wherever their rows lie."""
    central = members.groupBy("node").agg(F.sum("count").alias("central"))
    # A run of two is not split further.
    depths = F.sequence(F.lit(SHARED), F.when(F.col("count") > 2, LABELS).otherwise(SHARED))
    prefixes = F.transform(depths, lambda depth: F.substring("labels", F.lit(1), 2 * depth))
    runs = members.join(central, "node").select("node", "central", "tree", F.explode(prefixes).alias("prefix"))
    hubs = runs.groupBy("tree", "prefix").agg(F.max(F.struct("central", "node")).alias("hub"))
    ends = F.least("node", "hub.node").alias("src"), F.greatest("node", "hub.node").alias("dst")
    return runs.select("node", "tree", "prefix").join(hubs, ["tree", "prefix"]).select(*ends).where("src <> dst").distinct()


def _plausible(percent: int):
    """Keep pairs whose signatures do not rule out the similarity: the estimate
    may lie four standard deviations below it."""
    share = percent / 100
    least = (share - 4 * (share * (1 - share) / (TREES * LABELS)) ** 0.5) * TREES * LABELS

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, two = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(batch.num_rows, -1) for c in ("one", "two"))
                yield batch.select(["src", "dst"]).filter(pa.array((one == two).sum(axis=1) >= least))

    return keep


def _linked(shingle: int, percent: int):
    """Keep pairs of texts whose shingle sets are similar enough."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (shingle_sets(utf8(batch[c]), shingle) for c in ("one", "two"))
            common = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in zip(one, two, strict=True)]
            yield batch.select(["src", "dst"]).filter(pa.array([100 * n >= percent * (both - n) for n, both in common], pa.bool_()))

    return keep


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> U64(64 - BUCKET_BITS)).astype(np.int64)


def _bucket_counts(shingle: int):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for found in shingle_sets(utf8(batch["text"]), shingle):
                np.add.at(total, _buckets(found), 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    return count


def _rarest(shingle: int, percent: int, counts):
    """The rarest shingles of each text, as many as it takes for two similar
    texts to have one in common. The text with fewer shingles needs only those
    marked ``few``. Shingles that no other text has are left out. ``bits`` has
    one bit of each MinHash label."""

    def rarest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch["text"])
            for low, high in blocks(texts):
                rows, prints, places, few, sizes = [], [], [], [], []
                sets = list(shingle_sets(texts[low:high], shingle))
                bits = np.zeros((len(sets), 8 * WORDS_OF_BITS), np.uint8)
                bits[:, : TREES * LABELS // 8] = np.packbits((signatures(sets) & 1).astype(np.uint8), axis=1)
                for row, found in enumerate(sets, low):
                    n, often = len(found), counts.value[_buckets(found)]
                    order = np.lexsort((found, often))[: n + 1 + (-percent * n) // 100]
                    place = np.flatnonzero(often[order] > 1)
                    rows.append(np.full(len(place), row))
                    prints.append(found[order[place]].view(np.int64))
                    places.append(place)
                    few.append(place < n + 1 + (-2 * percent * n) // (100 + percent))
                    sizes.append(np.full(len(place), n))
                taken = pa.array(np.concatenate(rows))
                bits = bits.view(np.int64)[np.concatenate(rows) - low]
                columns = [batch["node"].take(taken), batch["component"].take(taken), *[pa.array(np.concatenate(c)) for c in (prints, places, few, sizes)]]
                columns += [pa.array(np.ascontiguousarray(bits[:, k])) for k in range(WORDS_OF_BITS)]
                names = ["node", "component", "print", "place", "few", "size", *[f"bits{k}" for k in range(WORDS_OF_BITS)]]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return rarest


def _joined(crowd: DataFrame, shingle: int, percent: int) -> DataFrame:
    """All pairs of similar texts in different components, with some that are not
    similar. ``crowd`` has ``node``, ``component`` and ``text``.

    Shingles are ordered by how many texts have them. If the first that two
    texts share comes late in one of them, too few are left to be similar.
    """
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    seen = crowd.select("text").mapInArrow(_bucket_counts(shingle), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts[seen["bucket"].to_numpy()] = seen["n"].to_numpy()
    rare = stored(
        crowd.mapInArrow(
            _rarest(shingle, percent, crowd.sparkSession.sparkContext.broadcast(counts)),
            "node binary, component binary, print long, place long, few boolean, size long" + "".join(f", bits{k} long" for k in range(WORDS_OF_BITS)),
        )
    )
    # What only one component has, like the text of a large group of copies, joins nothing new.
    shared = rare.groupBy("print").agg(F.min("component").alias("least"), F.max("component").alias("greatest")).where("least <> greatest")
    rare = rare.join(shared.select("print"), "print", "left_semi")
    # Bits of labels that differ are equal half of the time; four standard deviations are allowed for.
    unequal, n = (1 - percent / 100) / 2, TREES * LABELS
    differ = sum((F.bit_count(F.col(f"a.bits{k}").bitwiseXOR(F.col(f"b.bits{k}"))) for k in range(WORDS_OF_BITS)), F.lit(0))
    left = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    return (
        rare.where("few").alias("a").join(rare.alias("b"), "print")
        .where("a.component <> b.component and (a.size < b.size or a.size = b.size and a.node < b.node)")
        .where((100 + percent) * left >= percent * (F.col("a.size") + F.col("b.size")))
        .where(differ <= n * unequal + 4 * (n * unequal * (1 - unequal)) ** 0.5)
        .select(F.col("a.node").alias("src"), F.col("b.node").alias("dst")).distinct()
    )


def _with_both(pairs: DataFrame, values: DataFrame, value: str) -> DataFrame:
    """Add a node's value for both ends of each pair."""
    one, two = (values.select(F.col("node").alias(end), F.col(value).alias(name)) for end, name in (("src", "one"), ("dst", "two")))
    return pairs.join(one, "src").join(two, "dst")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents.

    ``docs`` has ``doc_id`` and ``text``. Words stand between blanks, A-Z equal
    a-z; a document's set holds its distinct runs of ``shingle`` words. Two
    documents are linked if 100 times the common shingles reach ``percent``
    times the union. Returns ``doc_id``, ``text_key`` (xxhash64 of the text),
    ``n_shingles``, ``component_id``, the smallest doc_id among all that are
    reachable over links, and ``component``, a key of this group. NULL, empty and blank texts have no shingles and are
    linked with nothing; their component is NULL. A NULL doc_id is never the smallest while another is there.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sketches = stored(texts.mapInArrow(_sketched(shingle), "doc_id long, text_key long, n_shingles long, node binary, labels binary"))
    nodes = stored(
        sketches.where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.min("doc_id").alias("least_id"), F.min("text_key").alias("text_key"), F.first("labels").alias("labels"))
    )
    trees = F.array(*[F.substring("labels", 2 * LABELS * t + 1, 2 * LABELS) for t in range(TREES)])
    leaves = nodes.select("node", F.posexplode(trees).alias("tree", "labels")).withColumn("prefix", F.substring("labels", 1, 2 * SHARED))
    crowds = leaves.groupBy("tree", "prefix").count().where("count > 1")
    members = stored(leaves.join(crowds, ["tree", "prefix"]).select("node", "tree", "labels", "count"))

    def with_text(some: DataFrame) -> DataFrame:
        keys = some.join(nodes.select("node", "text_key"), "node")
        found = texts.select("text_key", "text").join(keys.select("text_key"), "text_key", "left_semi").groupBy("text_key").agg(F.first("text").alias("text"))
        return stored(keys.join(found, "text_key"))

    def plausible(pairs: DataFrame) -> DataFrame:
        return stored(_with_both(pairs, nodes, "labels").mapInArrow(_plausible(percent), "src binary, dst binary"))

    def linked(pairs: DataFrame, full: DataFrame) -> DataFrame:
        return stored(_with_both(pairs, full, "text").select("src", "dst", "one", "two").mapInArrow(_linked(shingle, percent), "src binary, dst binary"))

    pairs = plausible(_with_hubs(members))
    components = connected_components(linked(pairs, with_text(pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct())))
    # Two members of a run have been compared; of more, those in different components may still be near.
    runs = members.where("count > 2").join(components, "node", "left").select(
        "node", "tree", F.substring("labels", 1, 2 * SHARED).alias("prefix"), F.coalesce("component", "node").alias("component")
    )
    mixed = runs.groupBy("tree", "prefix").agg(F.min("component").alias("least"), F.max("component").alias("greatest")).where("least <> greatest")
    crowd = with_text(runs.join(mixed, ["tree", "prefix"], "left_semi").select("node", "component").distinct())
    more = linked(plausible(_joined(crowd, shingle, percent)), crowd)
    components = connected_components(components.select(F.col("node").alias("src"), F.col("component").alias("dst")).unionByName(more))
    ids = components.join(nodes, "node").groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = nodes.join(components.join(ids, "component"), "node", "left").select(
        "node",
        F.when(F.col("component").isNull(), F.col("least_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("component", "node").alias("component"),
    )
    return sketches.join(found, "node", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "component",
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate group, that of the smallest doc_id,
    and all documents without words; with all columns of ``docs``."""
    found = near_duplicates(docs, shingle, percent)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    stay = found.where(F.col("component").isNotNull()).groupBy("component").agg(first).select("first.doc_id", "first.text_key")
    stay = stay.select(F.col("doc_id").alias("stays"), "text_key")
    rows = carried(docs, id=F.col("doc_id"), text_key=F.xxhash64("text"), wordless=~F.coalesce(F.col("text").rlike(WORD), F.lit(False)))
    kept = rows.where("not wordless").join(stay, "text_key").where(F.col("id").eqNullSafe(F.col("stays")))
    return unpacked(kept.dropDuplicates(["id", "text_key"])).unionByName(unpacked(rows.where("wordless")))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs, shingle=4).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
