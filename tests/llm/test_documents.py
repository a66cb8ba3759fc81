"""Operators on documents against brute force, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderlake.llm import contamination, mixing, near_dedup, passage_dedup, sharding, suffix_dedup
from tenderlake.llm.repeats import TEXT_BYTES, U64, Keys, Repeats, _answered, _blocks, _collected, _judged, _opened, _sent, _spread, difference_cover

SCHEMA = "doc_id long, text string, source string, size string, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows() -> list[tuple]:
    """Invented texts with copies, shared passages, NULLs, repeated rows and ids, and a very long text."""
    pick = random.Random(4)
    words = [f"w{k}é" if k % 7 == 0 else f"Word{k}" for k in range(60)]
    prose = lambda n: " ".join(pick.choice(words) for _ in range(n))
    passage, page = prose(60), prose(120)
    texts = [prose(pick.randint(1, 90)) for _ in range(30)]
    texts += [f"{prose(5)} {passage}\n{prose(9)}" for _ in range(6)] + [page] * 5
    texts += [page.replace(pick.choice(page.split()), "edited", 1) for _ in range(5)]
    texts += [None, "", " \t\n", "one", "one", "ab " * 400, passage, prose(4000)]
    rows = [(k * 3 % 101, t, pick.choice(["a", "b", "Ä", None]), "x", None) for k, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, page, None, None, None), (None, None, "a", None, None), (rows[0][0], "other text", "b", "", "")]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("period", [1, 2, 13, 66, 133, 400])
def test_difference_cover_gives_every_difference(period):
    cover = np.flatnonzero(difference_cover(period))
    assert {int(a - b) % period for a in cover for b in cover} == set(range(period))


def test_repeated_bytes(docs, no_docs, rows):
    length, texts = 40, [(r[1] or "").encode() for r in rows]
    seen = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    expected = Counter()
    for row, text in zip(rows, texts, strict=True):
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        kept = bytes(c for c, g in zip(text, gone, strict=True) if not g)
        expected[row[0], len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, suffix_dedup.repeated_bytes(docs, length).collect())) == expected
    assert suffix_dedup.repeated_bytes(no_docs).count() == 0


def thue_morse(symbols: tuple[str, str], between: list[str]) -> str:
    """Made-up regular text, on which sums of powers agree for different texts."""
    return "".join(group + symbols[k.bit_count() % 2] for k, group in enumerate(between))


def test_answers_are_held_for_one_block_at_a_time():
    read = []

    def replies():
        for block in range(50):
            for turn in range(2):
                for bucket in range(3):
                    read.append(block)
                    yield (0, block, turn, bucket), (2, 1, b"\x80", b"\x00")

    collected = _collected(replies())
    (shared, earlier), _ = next(collected)
    assert shared.tolist() == [True] * 3 and earlier.tolist() == [False] * 3
    assert max(read) <= 1
    assert next(collected) is None
    assert sum(1 for _ in collected) == 98


def test_blocks_share_messages_and_get_their_own_answers(monkeypatch):
    """Large corpora have very many blocks and buckets, which must not make a message each."""
    monkeypatch.setattr("tenderlake.llm.repeats.KEY_BYTES", 4_000)
    pick, buckets = random.Random(3), 16
    values = [[pick.randrange(400) for _ in range(pick.choice([0, 5, 40]))] for _ in range(60)]
    spread = lambda found: np.array(found, U64) * U64(0x9E3779B97F4A7C15)
    asked = [(2, Keys((spread(v), spread(v)), np.full(len(v), k))) for k, v in enumerate(values)]
    sent = list(_sent(0, asked, buckets, 64, True))
    assert len(sent) <= 6 * buckets
    replies = sorted(r for turn in (0, 1) for b in range(buckets) for r in _judged(turn, [m for m in sent if m[0] == b]))
    found = list(_collected(_opened(2, iter(replies))))
    assert len(found) == 120 and found[1::2] == [None] * 60
    for k, answers in enumerate(found[::2]):
        keys = asked[k][1]
        for answer in answers:
            others = {v for other in values[:k] + values[k + 1 :] for v in other}
            assert keys.shared(answer).tolist() == [v in others or values[k].count(v) > 1 for v in values[k]]
            before = {v for other in values[:k] for v in other}
            assert keys.preceded(answer).tolist() == [v in before or v in values[k][:at] for at, v in enumerate(values[k])]


def test_a_round_makes_the_symbols_of_a_text_once():
    made = []

    def symbols(texts):
        made.append(len(texts))
        return passage_dedup._words(texts)

    (block,) = _blocks([(1, b"a b c d e f g h i j k l"), (2, b"too short")])
    one, two = ((np.zeros(n, bool), np.zeros(n, bool)) for n in (1, 2))
    rounds = Repeats(symbols, 8, 5, 40, True)
    size = len(rounds.anchors(next(_blocks([(1, block.texts[0])])), [one])[0].distinct[0])
    made.clear()
    rounds.windows(block, [two, (np.zeros(size, bool), np.zeros(size, bool)), (np.zeros(0, bool), np.zeros(0, bool))])
    assert made == [2]


def test_equal_texts_shorter_than_a_window_stay(spark):
    rows = spark.createDataFrame([(k, text) for k in range(4) for text in ("seven words are too few for this", "eight words are just enough to be removed")], "doc_id long, text string")
    found = Counter((r.n_words, r.n_removed) for r in passage_dedup.repeated_passages(rows.repartition(2), 8).collect())
    assert found == {(7, 0): 4, (8, 8): 3, (8, 0): 1}


def test_ranges_may_touch_overlap_and_end_outside():
    pick = random.Random(5)
    for _ in range(300):
        size, width = pick.randrange(1, 40), pick.randrange(1, 9)
        starts = sorted(pick.choices(range(size), k=pick.randrange(9)))
        expected = [any(s <= k < s + width for s in starts) for k in range(size)]
        assert _spread(np.array(starts, np.int64), width, size).tolist() == expected


def test_texts_are_read_one_block_at_a_time_with_their_answers():
    read = []

    def pairs():
        for k in range(40):
            read.append(k)
            yield (k, b"x" * (TEXT_BYTES // 2)), None if k % 2 else [k]

    blocks = _answered(pairs())
    first, answers = next(blocks)
    assert (first.ids.tolist(), answers, read) == ([0, 1], [0], [0, 1])
    assert [(b.ids.tolist(), a) for b, a in blocks] == [([k, k + 1], [k]) for k in range(2, 40, 2)]


def test_regular_and_short_texts_are_not_taken_for_copies(spark):
    pick = random.Random(2)
    letters = ["".join(pick.choices("cdefghij", k=2)) for _ in range(1024)]
    words = [" ".join(pick.choices(["c", "d", "e", "f", "g", "h"], k=2)) + " " for _ in range(1024)]
    one = [thue_morse(("a", "b"), letters), thue_morse(("b", "a"), letters)]
    two = [thue_morse(("a ", "b "), words), thue_morse(("b ", "a "), words)]
    short = [(None, "one short text"), (None, "and another"), (7, "one more"), (7, "not the same")]
    for texts, operator in ((one, suffix_dedup.repeated_bytes), (two, passage_dedup.repeated_passages)):
        rows = spark.createDataFrame([*enumerate(texts), *short], "doc_id long, text string")
        assert {r.n_removed for r in operator(rows.repartition(2)).collect()} == {0}


def test_repeated_passages_keep_the_first(docs, rows):
    length, seen, found = 8, set(), {}
    unique = [r for r in rows if r[0] is not None and Counter(x[0] for x in rows)[r[0]] == 1]
    for row in sorted(unique, key=lambda r: r[0]):
        words, gone = WORD.findall(row[1] or ""), set()
        for k in range(len(words) - length + 1):
            window = tuple(words[k : k + length])
            gone |= set(range(k, k + length)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        found[row[0]] = (len(words), len(gone), sha256(kept.encode()).hexdigest())
    once = docs.where(docs.doc_id.isin(list(found)))
    assert {r[0]: tuple(r)[1:] for r in passage_dedup.repeated_passages(once, length).collect()} == found
    assert passage_dedup.repeated_passages(docs, length).count() == len(rows)
    assert passage_dedup.repeated_passages(docs.where("false")).count() == 0


def test_benchmark_hits(spark, docs, rows):
    page = next(r[1] for r in rows if r[1] and rows[-3][1] == r[1])
    items = [(2, page[100:300]), (10, page[100:300].upper()), (3, "one"), (4, None), (5, "?!"), (None, "nowhere to be found " * 4)]
    norm = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = norm(text)
        for k in range(len(words) - min(10, len(words)) + 1 if words else 0):
            windows[tuple(words[k : k + 10])].add(str(item or ""))
    expected = Counter()
    for row in rows:
        words, hit, ids = norm(row[1]), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    ids |= owners
        expected[row[0], len(words), len(hit), ",".join(sorted(ids))] += 1
    table = spark.createDataFrame(items, "item_id long, text string")
    for patterns in (1_000_000, 20):  # in one pass over the documents, and in several
        found = contamination.benchmark_hits(docs, table, patterns=patterns).collect()
        assert Counter((r.input_row.doc_id, r.n_words, sum(r.hits[1::2]) - sum(r.hits[::2]), ",".join(r["items"])) for r in found) == expected


def test_near_duplicates_match_all_pairs(docs, no_docs, rows):
    sets = []
    for row in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for _ in rows:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if one and 5 * len(one & two) >= 4 * len(one | two):
                    group[a] = group[b] = min(group[a], group[b])
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True))
    found = near_dedup.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    kept = near_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for g, s in zip(group, sets, strict=True) if s}) + sum(not s for s in sets)
    assert near_dedup.without_near_duplicates(no_docs).count() == 0


def test_edits_meet_their_base_text_in_any_partitioning(spark):
    # Invented texts: each edit is near to the base (0.81 to 0.9), hardly to other edits.
    words = [f"b{k}" for k in range(204)]
    edits = [[f"e{k}" if at in range(k % 20 * 10, k % 20 * 10 + 15) else w for at, w in enumerate(words)] for k in range(400)]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate([words, *edits])], "doc_id long, text string")
    members = docs.select(F.col("doc_id").cast("string").cast("binary").alias("node"), F.lit(0).alias("tree"), F.lit(b"same labels 1234").alias("labels"), F.lit(401).alias("count"))
    for partitions in (1, 40):
        pairs = near_dedup._with_hubs(members.repartition(partitions)).collect()
        assert len(pairs) == 400 and len(set.intersection(*({bytes(p.src), bytes(p.dst)} for p in pairs))) == 1
    assert {r.component_id for r in near_dedup.near_duplicates(docs).collect()} == {0}


def test_near_pairs_in_a_crowd_from_one_template(spark):
    # Invented texts: all share 172 of 196 shingles (similarity 0.78), planted pairs 177 (0.82).
    template = " ".join(f"t{k}" for k in range(176))
    own = lambda name, n: " ".join(f"{name}x{k}" for k in range(n))
    rows = [(k, f"{template} {own(f'd{k}', 24)}") for k in range(300)]
    rows += [(1000 + k, f"{template} {own(f'p{k // 2}', 5)} {own(f'q{k}', 19)}") for k in range(60)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k if k < 1000 else k - k % 2 for k, _ in rows}


def test_mix_reaches_capped_targets(docs, no_docs, rows):
    found = mixing.mixed_documents(docs, max_epochs=2.0).collect()
    assert len(found) == len(rows)
    sources = defaultdict(list)
    for r in found:
        assert r["size"] == len(WORD.findall(r.input_row.text or "")) and r.epochs <= 2
        sources[r.input_row.source].append(r)
    names = sorted(sources, key=lambda s: (s is None, s))
    sizes, weights = [sum(r["size"] for r in sources[s]) for s in names], [(5, 2, 1)[k % 3] for k in range(len(names))]
    targets, open_ = [0.0] * len(names), set(range(len(names)))
    while open_:  # clamp the sources that exceed their cap, share again
        left = 1.5 * sum(sizes) - sum(targets[k] for k in range(len(names)) if k not in open_)
        share = {k: left * weights[k] / sum(weights[j] for j in open_) for k in open_}
        over = {k for k in open_ if share[k] > 2 * sizes[k]}
        for k in over or open_:
            targets[k] = 2.0 * sizes[k] if over else share[k]
        open_ -= over or open_
    for name, target in zip(names, targets, strict=True):
        assert sources[name][0].target == pytest.approx(target)
        assert abs(sum(r["size"] * r.epochs for r in sources[name]) - target) <= max(r["size"] for r in sources[name]) / 2
    assert mixing.mixed_documents(no_docs).count() == 0


def test_shards_are_even_and_whole(docs, no_docs, rows):
    found = sharding.sharded_documents(docs, 3).collect()
    slots, size, places = defaultdict(list), Counter(), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        size[r.shard] += r["size"]
        places[r.input_row.text].add(r.shard)
    assert len(found) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())
    assert max(size.values()) <= max(sum(size.values()) / 3 * 1.01, max(r["size"] for r in found) * 1.01)
    assert sharding.sharded_documents(no_docs).count() == 0


def test_best_fit_takes_the_tightest_bin():
    assert sharding.best_fit([7, 6, 3, 2, 2], 10) == [0, 1, 0, 1, 1]
    pick = random.Random(2)
    sizes, room, expected = sorted((pick.randint(1, 50) for _ in range(400)), reverse=True), [], []
    for s in sizes:
        fits = [(r, k) for k, r in enumerate(room) if r >= s]
        if not fits:
            room.append(60)
            fits = [(60, len(room) - 1)]
        expected.append(min(fits)[1])
        room[min(fits)[1]] -= s
    assert sharding.best_fit(sizes, 60) == expected
