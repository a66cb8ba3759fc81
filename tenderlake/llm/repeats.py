"""Find long repeated stretches over a whole corpus with a difference cover.

A difference cover D of a period v is a set of residues such that for any two
positions there is one shift below v that takes both into D. So two equal
windows of L symbols, wherever they start, always share an anchor: a position
of the cover in both, with the same L - v + 1 symbols after it. That gives
four rounds, each a shuffle of prints instead of texts:

1. whole documents: of equal ones only the first takes part from then on;
2. anchors: only positions within reach of an anchor that occurs twice can
   start a repeated window (a small part of the corpus);
3. stretches: the L + v - 1 symbols after such an anchor hold v windows. If they
   occur earlier, all of these windows do, and need not be asked for;
4. windows: the other positions in reach, by the print of their whole window.

The first occurrence of a window is never skipped, so every other one finds it.

Anchors only narrow the search, so a weak print will do. All that decides what
is repeated rests on 128 bits: digests of whole documents, and for stretches and
windows two prints that are mixed every few symbols, so that no regular text
makes different ones agree.

Texts stay where they are. Each input partition is read as blocks of bounded
size; blocks send their distinct prints to the buckets and get two bits back for
each. The text side is a plain scan, so a lost executor costs a rescan of its files.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from hashlib import blake2b
from itertools import groupby, repeat
from typing import Any

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.prints import U64, Stretches, blocks, mixed

#: Bytes of text in a block, which is what one task holds arrays for at a time.
TEXT_BYTES = 3 << 18
#: Bytes of text for each bucket of prints. A task sorts one bucket.
BUCKET_BYTES = 8 << 20
#: Bytes of prints after which the blocks of a partition send what they ask.
KEY_BYTES = 16 << 20
#: Symbols after which a strong print is mixed.
MIXED = 100
LAST = np.iinfo(np.int64).max


def difference_cover(period: int) -> np.ndarray:
    """Residues, as a mask, whose differences give every number modulo ``period``.

    The construction of Colbourn and Ling: 6r + 4 residues for periods up to
    24r^2 + 36r + 13.
    """
    r = 0
    while 24 * r * r + 36 * r + 13 < period:
        r += 1
    steps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
    mask = np.zeros(period, bool)
    mask[np.cumsum([0, *steps]) % period] = True
    return mask


class Block:
    """Some documents of an input partition, in the order of their ids (NULL last)."""

    def __init__(self, rows: Iterable[Any]) -> None:
        found = [(LAST if i is None else i, k, t) for k, (i, t) in enumerate(rows)]
        found.sort(key=lambda x: x[:2])
        self.ids = np.array([x[0] for x in found], np.int64)
        self.texts = [x[2] for x in found]
        #: Numbers and bounds of the documents of each run, once anchors were looked for.
        self.runs: list[tuple[np.ndarray, np.ndarray]] = []
        #: What the steps of one round share.
        self.lines: list[tuple[np.ndarray, np.ndarray, Line]] | None = None
        self.keys: Keys | None = None

    def holding(self, length: int) -> np.ndarray:
        """The numbers of the documents that may hold ``length`` symbols: each takes a byte at least."""
        return np.flatnonzero(np.fromiter(map(len, self.texts), np.int64, len(self.texts)) >= length)


def _blocks(rows: Iterable[Any]) -> Iterator[Block]:
    held, size = [], 0
    for doc_id, text in rows:
        held.append((doc_id, bytes(text or b"")))
        size += len(held[-1][1]) + 100
        if size >= TEXT_BYTES:
            yield Block(held)
            held, size = [], 0
    if held:
        yield Block(held)


#: Makes the symbols of some texts, and the bounds of each text in them.
Symbols = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
#: For each distinct key of a block: whether other blocks have it, and have it earlier.
Answers = tuple[np.ndarray, np.ndarray]
#: Where a reply belongs: partition, first block, round and bucket.
Address = tuple[int, int, int, int]


#: Prints of 64 bits, or of 128 bits as two arrays.
Prints = tuple[np.ndarray, ...]
NO_PRINTS = np.zeros(0, U64)


def grouped(prints: Prints, ids: np.ndarray | None = None, kind: str = "stable") -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal prints together, by id and then as they came, and
    whether each but the first equals the one before it. Equal prints may come in any order
    with ``kind`` quicksort, which is faster."""
    order = np.argsort(prints[0], kind=kind) if ids is None else np.lexsort((ids, prints[0]))
    same = [p[order][1:] == p[order][:-1] for p in prints]
    if len(prints) == 2 and (same[0] & ~same[1]).any():
        order = np.lexsort(prints[::-1] if ids is None else (ids, *prints[::-1]))
        same = [p[order][1:] == p[order][:-1] for p in prints]
    return order, np.logical_and.reduce(same)


class Keys:
    """The distinct values among a block's prints, with their documents' ids."""

    def __init__(self, prints: Prints, ids: np.ndarray | None = None) -> None:
        order, same = grouped(prints, kind="quicksort")
        starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(order)), bool), ~same]))
        self.first = np.minimum.reduceat(order, starts) if len(starts) else order
        self.distinct = tuple(p[self.first] for p in prints)
        count = np.diff(np.append(starts, len(order)))
        self.place = np.empty(len(order), np.int32)
        self.place[order] = np.repeat(np.arange(len(starts), dtype=np.int32), count)
        self.ids, self.twice = None if ids is None else ids[self.first], count > 1

    def shared(self, answers: Answers) -> np.ndarray:
        """Which of the prints occur at least twice in the corpus."""
        return (answers[0] | self.twice)[self.place]

    def preceded(self, answers: Answers) -> np.ndarray:
        """Which of the prints occur earlier in the corpus."""
        out = np.ones(len(self.place), bool)
        out[self.first] = answers[1]
        return out


def _joined(parts: list[Prints], n: int = 2) -> Prints:
    return tuple(np.concatenate([NO_PRINTS, *(p[k] for p in parts)]) for k in range(n))


class Line:
    """The symbols of some documents in a row."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray) -> None:
        self._symbols, self.weak = symbols, Stretches(symbols)
        self._ends = np.repeat(bounds[1:], np.diff(bounds))

    def holding(self, at: np.ndarray, width: int) -> np.ndarray:
        """Those of some positions from which ``width`` symbols stay in the document."""
        return at[at + width <= self._ends[at]]

    @cached_property
    def _second(self) -> Stretches:
        return Stretches(mixed(self._symbols * U64(0xC2B2AE3D27D4EB4F) + U64(1)))

    def strong(self, at: np.ndarray, width: int) -> Prints:
        """Prints of 128 bits of the ``width`` symbols from each position."""
        out = []
        for side in (self.weak, self._second):
            held = np.full(len(at), width, U64)
            for low in range(0, width, MIXED):
                held = mixed(held * U64(0x9FB21C651E98DF25) + side.prints(at + low, at + min(low + MIXED, width)))
            out.append(held)
        return tuple(out)


def _spread(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the ranges of ``width`` from ``starts``, which ascend."""
    edges = np.zeros(size + 1, np.int8)
    if len(starts):
        gaps = np.flatnonzero(starts[1:] > starts[:-1] + width)
        edges[starts[0]] = 1
        edges[starts[gaps + 1]] = 1
        edges[starts[gaps] + width] = -1
        edges[min(starts[-1] + width, size)] = -1
    return np.cumsum(edges[:size], dtype=np.int8).view(bool)


class Repeats:
    """The rounds of one block. Each takes the answers to the rounds before it.
    With ``ordered``, only windows that occur earlier count as repeated."""

    def __init__(self, symbols: Symbols, length: int, period: int, anchor_bits: int, ordered: bool) -> None:
        self.symbols, self.length, self.anchor_bits, self.ordered = symbols, length, anchor_bits, ordered
        self.cover, self.width, self.long = difference_cover(period), length - period + 1, length + period - 1

    def _lines(self, block: Block, answers: list[Answers]) -> list[tuple[np.ndarray, np.ndarray, Line]]:
        """Runs of documents that are not copies: their numbers, bounds and symbols."""
        if block.lines is None:
            numbers, block.lines = np.flatnonzero(~self._copies(block, answers)), []
            texts = [block.texts[k] for k in numbers]
            for low, high in blocks(texts):
                symbols, bounds = self.symbols(texts[low:high])
                block.lines.append((numbers[low:high], bounds, Line(symbols, bounds)))
        return block.lines

    def documents(self, block: Block) -> Keys:
        """Digests of the documents that may hold a window."""
        if block.keys is None:
            holding = block.holding(self.length)
            digests = np.frombuffer(b"".join(blake2b(block.texts[k], digest_size=16).digest() for k in holding), U64)
            block.keys = Keys((digests[::2], digests[1::2]), block.ids[holding])
        return block.keys

    def _copies(self, block: Block, answers: list[Answers], shared: bool = False) -> np.ndarray:
        """Which documents equal an earlier one, or with ``shared`` any other."""
        keys, out = self.documents(block), np.zeros(len(block.texts), bool)
        out[block.holding(self.length)] = (keys.shared if shared else keys.preceded)(answers[0])
        return out

    def anchors(self, block: Block, answers: list[Answers]) -> tuple[Keys, list[np.ndarray]]:
        """Keys of the anchors in all documents but copies, and their places in each run."""
        values, places, block.runs = [], [], []
        for numbers, bounds, line in self._lines(block, answers):
            block.runs.append((numbers, bounds))
            lengths = np.diff(bounds)
            cover = np.resize(self.cover, lengths.max())
            at = line.holding(np.flatnonzero(np.concatenate([cover[:n] for n in lengths])), self.width)
            values.append((line.weak.prints(at, at + self.width) >> U64(64 - self.anchor_bits),))
            places.append(at)
        return Keys(_joined(values, 1)), places

    def _shared_anchors(self, block: Block, answers: list[Answers]) -> list[np.ndarray]:
        keys, places = self.anchors(block, answers)
        return _like(keys.shared(answers[1]), places)

    def _asked(self, block: Block, answers: list[Answers], places: list[np.ndarray], width: int) -> Keys:
        """Strong keys of ``width`` symbols from some places in each run."""
        values, ids = [], [np.zeros(0, np.int64)]
        for (numbers, bounds, line), at in zip(self._lines(block, answers), places, strict=True):
            values.append(line.strong(at, width))
            if self.ordered:
                ids.append(np.repeat(block.ids[numbers], np.diff(bounds))[at])
        return Keys(_joined(values), np.concatenate(ids) if self.ordered else None)

    def stretches(self, block: Block, answers: list[Answers]) -> tuple[Keys, list[np.ndarray], list[np.ndarray]]:
        """Keys and places of the stretches after shared anchors, and these anchors."""
        shared = self._shared_anchors(block, answers)
        places = [line.holding(at, self.long) for (*_, line), at in zip(self._lines(block, answers), shared, strict=True)]
        return self._asked(block, answers, places, self.long), places, shared

    def windows(self, block: Block, answers: list[Answers]) -> tuple[Keys, list[np.ndarray], list[np.ndarray]]:
        """Keys and starts of all windows in reach of a shared anchor, but for those of
        stretches that occur earlier; and which positions start a window of a repeated stretch."""
        keys, places, shared = self.stretches(block, answers)
        earlier, repeated = keys.preceded(answers[2]), (keys.preceded if self.ordered else keys.shared)(answers[2])
        known, period = [], len(self.cover)
        starts = []
        lines = self._lines(block, answers)
        for (_, bounds, line), anchors, skipped, found in zip(lines, shared, _like(earlier, places), _like(repeated, places), strict=True):
            size = bounds[-1]
            reach = _spread(np.maximum(anchors - period + 1, 0), period, size)
            starts.append(line.holding(np.flatnonzero(reach & ~_spread(skipped, period, size)), self.length))
            known.append(np.flatnonzero(_spread(found, period, size)))
        return self._asked(block, answers, starts, self.length), starts, known

    def covered(self, block: Block, answers: list[Answers]) -> Iterator[tuple[int, np.ndarray]]:
        """For each document its number and a mask of the symbols in repeated windows."""
        copies = self._copies(block, answers)
        whole = copies if self.ordered else self._copies(block, answers, shared=True)
        keys, starts, known = self.windows(block, answers)
        repeated = _like((keys.preceded if self.ordered else keys.shared)(answers[3]), starts)
        for (numbers, bounds), found, more in zip(block.runs, repeated, known, strict=True):
            inside = _spread(found, self.length, bounds[-1]) | _spread(more, self.length, bounds[-1])
            for k, number in enumerate(numbers):
                own = inside[bounds[k] : bounds[k + 1]]
                yield number, own | (whole[number] and len(own) >= self.length)
        for number in np.flatnonzero(copies):
            # Equal texts that are too short for a window stay.
            count = np.diff(self.symbols([block.texts[number]])[1])[0]
            yield number, np.full(count, count >= self.length)


def _like(chosen: np.ndarray, places: list[np.ndarray]) -> list[np.ndarray]:
    """The chosen ones of some places, run by run."""
    cuts = np.cumsum([0, *map(len, places)])
    return [at[chosen[low:high]] for at, low, high in zip(places, cuts, cuts[1:])]


def _sent(partition: int, asked: Iterable[tuple[int, Keys]], buckets: int, bits: int, ordered: bool) -> Iterator[tuple[int, tuple]]:
    """The distinct keys of a partition's blocks, which come with their numbers of documents,
    cut by ranges of the key space. Blocks share messages, or there would be one for every
    block and bucket, most of them with few keys."""
    number, held, size = 0, [], 0
    for documents, keys in asked:
        held.append((documents, keys.distinct, keys.ids))
        size += sum(p.nbytes for p in keys.distinct)
        if size >= KEY_BYTES:
            yield from _messages((partition, number), held, buckets, -(-(1 << bits) // buckets), ordered)
            number, held, size = number + len(held), [], 0
    if held:
        yield from _messages((partition, number), held, buckets, -(-(1 << bits) // buckets), ordered)


def _messages(sender: tuple[int, int], held: list[tuple], buckets: int, width: int, ordered: bool) -> Iterator[tuple[int, tuple]]:
    """One message to each bucket that some blocks have keys for: block by block, with their
    counts. The first bucket always gets one, with the blocks' numbers of documents, so that
    blocks without keys get an answer too."""
    documents, prints, ids = zip(*held, strict=True)
    borders = np.array([b * width for b in range(buckets)], U64)
    counts = np.array([np.diff(np.append(np.searchsorted(p[0], borders), len(p[0]))) for p in prints])
    order = _by_number(np.tile(np.arange(buckets), len(held)), counts)
    first, *second = (p[order] for p in _joined(prints, len(prints[0])))
    owners = np.concatenate(ids)[order] if ordered else None
    high = 0
    for bucket, count in enumerate(counts.T):
        low, high = high, high + int(count.sum())
        if high > low or bucket == 0:
            part = (first[low:high] - U64(bucket * width)).astype(np.uint32 if width <= 1 << 32 else U64)
            sizes = documents if bucket == 0 else None
            yield bucket, (sender, (sizes, count.astype(np.int32)), (part, *(s[low:high] for s in second)), owners[low:high] if ordered else None)


def _by_number(numbers: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The order of things by their number, else as they came. There are ``counts`` things of each of the ``numbers``."""
    return np.argsort(np.repeat(numbers.astype(np.min_scalar_type(numbers.max())), counts.ravel()), kind="stable")


def _judged(turn: int, messages: Iterable[tuple[int, tuple]]) -> Iterator[tuple[Address, tuple]]:
    """Sort a bucket's keys; tell the blocks which of their keys others have too, and which others have earlier."""
    sent: list[tuple] = []
    for bucket, message in messages:
        sent.append(message)
    if not sent:
        return
    sent.sort(key=lambda m: m[0])
    prints = tuple(np.concatenate([m[2][k] for m in sent]) for k in range(len(sent[0][2])))
    order, same = grouped(prints, None if sent[0][3] is None else np.concatenate([m[3] for m in sent]))
    same = np.concatenate([[False], same, [False]])
    shared, preceded = np.zeros(len(order), bool), np.zeros(len(order), bool)
    shared[order], preceded[order] = (same[1:] | same[:-1])[: len(order)], same[: len(order)]
    del prints, order, same
    begin = 0
    for (partition, number), blocks_sent, (part, *_), _ in sent:
        end = begin + len(part)
        bits = np.packbits(shared[begin:end]).tobytes(), np.packbits(preceded[begin:end]).tobytes()
        yield (partition, number, turn, bucket), (*blocks_sent, *bits)
        begin = end


def _opened(turns: int, replies: Iterable[tuple[Address, tuple]]) -> Iterator[tuple[Address, tuple]]:
    """Replies to blocks that asked together, as one reply for each block and round. They
    must be sorted, and come out so. Of each round, those of two messages are held at most."""
    waiting: list[deque] = [deque() for _ in range(turns)]
    for (partition, number, turn), own in groupby(replies, key=lambda r: r[0][:3]):
        parts = [r for _, r in own]
        sizes, counts = parts[0][0], np.array([p[1] for p in parts])
        order = _by_number(np.tile(np.arange(len(sizes)), len(parts)), counts)
        shared, preceded = (np.concatenate([_unpacked(p[k], int(p[1].sum())) for p in parts])[order] for k in (2, 3))
        end = 0
        for block, (size, count) in enumerate(zip(sizes, counts.sum(axis=0).tolist(), strict=True), number):
            begin, end = end, end + count
            bits = (np.packbits(b[begin:end]).tobytes() for b in (shared, preceded))
            waiting[turn].append(((partition, block, turn, 0), (size, count, *bits)))
        while all(waiting):
            yield from [w.popleft() for w in waiting]


def _collected(replies: Iterable[tuple[Address, tuple]]) -> Iterator[list[Answers] | None]:
    """The answers to the blocks of one partition: for each block and round, in the order of
    its keys. They come with a block's first document, and nothing with its others. Replies
    must be sorted; only those to one block are held at a time."""
    for _, own in groupby(replies, key=lambda r: r[0][1]):
        answers, size = [], 0
        for _, turn in groupby(own, key=lambda r: r[0][2]):
            parts = [r for _, r in turn]
            size = parts[0][0]
            answers.append(tuple(np.concatenate([_unpacked(r[k], r[1]) for r in parts]) for k in (2, 3)))
        yield answers
        yield from repeat(None, size - 1)


def _unpacked(bits: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=count).astype(bool)


def _answered(pairs: Iterable[tuple[Any, list[Answers] | None]]) -> Iterator[tuple[Block, list[Answers]]]:
    """Blocks of documents with the answers that came beside them."""
    waiting: deque[list[Answers]] = deque()

    def rows() -> Iterator[Any]:
        for row, answers in pairs:
            if answers is not None:
                waiting.append(answers)
            yield row

    for block in _blocks(rows()):
        yield block, waiting.popleft()


class Rounds:
    """Questions asked so far by the blocks of ``rows``, with the answers next to the texts."""

    def __init__(self, rows: RDD, buckets: int) -> None:
        self.rows, self.buckets, self.replies = rows, buckets, []

    def answered(self) -> RDD:
        """Each block with its answers. Both sides have equal partitions and orders. They meet
        document by document, as Spark zips a hundred elements at a time."""
        n, turns = self.rows.getNumPartitions(), len(self.replies)
        replies = self.rows.context.union(self.replies).repartitionAndSortWithinPartitions(n, lambda address: address[0])
        return self.rows.zip(replies.mapPartitions(lambda own: _collected(_opened(turns, own)))).mapPartitions(_answered)

    def ask(self, asked: RDD, bits: int, ordered: bool) -> None:
        """Send the keys of each block, which come with its number of documents."""
        buckets, turn = self.buckets, len(self.replies)
        sent = asked.mapPartitionsWithIndex(lambda i, keys: _sent(i, keys, buckets, bits, ordered))
        self.replies.append(sent.partitionBy(buckets, int).mapPartitions(lambda messages: _judged(turn, messages)))


def repeated_symbols(
    docs: DataFrame, symbols: Symbols, length: int, period: int, first_stays: bool, result: Callable[[bytes, np.ndarray], tuple]
) -> RDD:
    """Apply ``result`` to each text and the mask of its repeated symbols.

    ``docs`` has ``doc_id`` (whole numbers) and ``text``, and is best read
    straight from files, as it is scanned once for each round. A symbol is
    repeated if a window of ``length`` symbols of one document that covers it
    also starts elsewhere or, with ``first_stays``, earlier: under a smaller
    doc_id, or before in the same document. NULL ids come last; documents of
    equal id count in the order of their partitions. Returns tuples of doc_id
    and what ``result`` returns.
    """
    spark = docs.sparkSession
    # Plain tuples take much less time than rows on their way to the answers.
    rows = docs.select("doc_id", F.col("text").cast("binary")).rdd.map(tuple)
    # Answers are joined to texts by partition: both sides need equally many.
    missing = int(spark.conf.get("spark.sql.shuffle.partitions")) - rows.getNumPartitions()
    if missing > 0:
        rows = rows.union(spark.sparkContext.parallelize([], missing))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(rows.getNumPartitions(), size // BUCKET_BYTES)
    anchor_bits = min(64, 31 + buckets.bit_length())
    rounds = Repeats(symbols, length, period, anchor_bits, first_stays)

    asked = Rounds(rows, buckets)
    asked.ask(rows.mapPartitions(_blocks).map(lambda b: (len(b.texts), rounds.documents(b))), 64, first_stays)
    asked.ask(asked.answered().map(lambda x: (len(x[0].texts), rounds.anchors(*x)[0])), anchor_bits, False)
    asked.ask(asked.answered().map(lambda x: (len(x[0].texts), rounds.stretches(*x)[0])), 64, first_stays)
    asked.ask(asked.answered().map(lambda x: (len(x[0].texts), rounds.windows(*x)[0])), 64, first_stays)

    def results(pair: tuple[Block, list[Answers]]) -> Iterator[tuple]:
        block, answers = pair
        for number, mask in rounds.covered(block, answers):
            key = int(block.ids[number])
            yield (None if key == LAST else key, *result(block.texts[number], mask))

    return asked.answered().flatMap(results)
