"""Operators that learn, on texts and vectors made up for the test."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tenderlake.llm import code_switching, neighbours, personal_data, toxicity


def test_toxicity_sees_through_obfuscation(spark):
    pick = random.Random(1)
    words = ["river", "morning", "table", "letter", "window", "garden", "idiom", "stupor", "people", "little"]
    prose = lambda: [pick.choice(words) for _ in range(12)]
    rows = []
    for k in range(600):
        text = prose()
        if k % 4 == 0:
            text.insert(3, pick.choice(["idiot", "stupid"]))
        rows.append((k, " ".join(text), int(k % 4 == 0), 0.5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")
    model = toxicity.learn_toxicity(docs, docs.select("doc_id", "toxic"))
    # Obfuscated insults and odd texts, made up for the test.
    bad = ["you 1d10t", "what an i d i o t", "so stuuupid", "$tup1d", "s.t.u.p.i.d"]
    good = [None, "", "   ", "a little garden", "12345 67890", "a a a a", "letter " * 30000]
    test = spark.createDataFrame(list(enumerate(bad + good)), "doc_id long, text string")
    found = {r.input_row.doc_id: r.score for r in toxicity.toxicity_scores(test, model).collect()}
    assert [found[k] >= 0.5 for k in range(len(bad + good))] == [True] * len(bad) + [False] * len(good)
    nothing = toxicity.learn_toxicity(docs.limit(0), docs.limit(0).select("doc_id", "toxic"))
    assert {r.score < 0.5 for r in toxicity.toxicity_scores(test, nothing).collect()} == {True}


def test_chain_runs_unbroken_through_lanes():
    random_ = np.random.default_rng(1)
    words, changes, bounds = random_.random((300, 3)), random_.random((3, 3)), np.array([0, 150, 150, 155, 300])
    forward, backward = code_switching.forward_backward(words, changes, code_switching.Lanes(bounds))
    found = forward * backward
    for a, b in ((0, 150), (150, 155), (155, 300)):
        ahead, behind = [np.full(3, 1 / 3)], [np.ones(3)]
        for t in range(a, b):
            ahead.append(ahead[-1] @ changes * words[t] / words[t].sum())
        for t in range(b - 1, a, -1):
            behind.insert(0, changes @ (words[t] * behind[0]) / words[t].sum())
        expected = np.array(ahead[1:]) * np.array(behind)
        np.testing.assert_allclose(found[a:b] / found[a:b].sum(1, keepdims=True), expected / expected.sum(1, keepdims=True))


def test_languages_of_mixed_text(spark):
    pick = random.Random(2)
    made_up = {"xx": ["bako", "tiru", "moka", "paki"], "yy": ["straum", "grent", "schlof", "brunt"]}
    prose = lambda lang, n: " ".join(pick.choice(made_up[lang]) for _ in range(n))
    rows = [(k, prose(lang, 20), lang) for k, lang in enumerate(["xx", "yy"] * 60)]
    model = code_switching.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [prose("xx", 30) + " " + prose("yy", 10), prose("yy", 5000), None, "", "12 34 — €", "bako"]
    docs = spark.createDataFrame(list(enumerate(texts)), "score long, text string")
    found = sorted(code_switching.language_scores(docs, model).collect(), key=lambda r: r.input_row.score)
    assert [r.lang_pred for r in found] == ["xx", "yy", "und", "und", "und", "xx"]
    assert 0.7 < found[0].score < 0.8 and found[1].score > 0.95
    assert code_switching.learn_languages(spark.createDataFrame([(1, None, None)], "doc_id long, text string, lang string")) is None
    assert {r.lang_pred for r in code_switching.language_scores(docs, None).collect()} == {"und"}


def test_neighbours_against_brute_force(spark):
    random_ = np.random.default_rng(3)
    centres = random_.standard_normal((20, 16)) * 3
    vectors = [centres[k % 20] + random_.standard_normal(16) for k in range(3000)]
    vectors[50:80] = [vectors[0]] * 30  # equal vectors: ties go to the smaller id
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 16), (9100, [float("nan")] * 16), (9200, [None] * 16), (9300, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    stored = np.array(vectors, np.float32).astype(float)
    found: dict[int, list] = {}
    for r in sorted(neighbours.nearest_neighbours(table, "vec_id % 100 = 0").collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 100))
    hits = 0
    for query, near in found.items():
        distance = np.sqrt(((stored - stored[query]) ** 2).sum(axis=1))
        best = [k for k in np.lexsort((np.arange(3000), distance)) if k != query][:10]
        hits += len({n for n, _ in near} & set(best))
        assert all(score == distance[n] for n, score in near) and len(near) == 10
    assert hits >= 0.9 * 300 and [n for n, _ in found[0]] == list(range(50, 60))
    few = neighbours.nearest_neighbours(table.where("vec_id < 3"), "vec_id = 0").collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert neighbours.nearest_neighbours(table.limit(0), "true").count() == 0


def test_personal_data_spans(spark):
    # Addresses, numbers and credentials are made up for the test.
    texts = [
        "é a@b.c_d@e.f and x@y", "1.2.3.4.5.6.7.8 999.1.1.1 10.0.0.255", "\x01 4111 1111-1111 1111, 4111 1111 1111 1112",
        "+1 (234) 567-8901. +12 3", "9" * 30000, "a" * 50000 + "@", "1 " * 20000, None, "",
        *[f'api token = "{k:x}f{k * 7919:x}0123456789abcdef"' for k in range(10, 30)], *[f"the word room{k}floor of" for k in range(10000, 10020)],
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "email long, text string")
    found = personal_data.personal_data(docs, personal_data.learn_personal(docs))
    spans = [r.spans for r in found.select("input_row.email", personal_data.listed(*personal_data.KINDS).alias("spans")).orderBy(F.col("email")).collect()]
    assert spans[:9] == [
        "email:2:7,email:7:13", "ip:0:7,ip:8:15,ip:26:36", "card:2:21", "phone:0:17", "", "", "", "", "",
    ]
    assert all(re.fullmatch(r"credential:13:\d+", s) for s in spans[9:29]) and set(spans[29:]) == {""}
    assert personal_data.personal_data(docs.limit(0), personal_data.learn_personal(docs.limit(0))).count() == 0


def test_toxicity_is_learned_from_texts_with_one_heading(spark):
    # Invented texts that differ only after a long common heading.
    heading = "Minutes of the weekly meeting of the residents of the old harbour district. "
    rows = [(k, heading + (f"you idiot number {k}" if k % 2 else f"thank you number {k}"), k % 2) for k in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    found = toxicity.toxicity_scores(table, model).select("input_row.toxic", "score").collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in found)


def test_obfuscated_words_are_restored_however_written():
    # Deliberately obfuscated spellings, made up for the test.
    prose = "the idiot and the dumbass met an ass on the old road to the mill where the water ran in the sun " * 40
    model = np.zeros(27**3)
    codes = [0, 0, *[ord(c) - 96 if c != " " else 0 for c in prose.replace(" ", "  ")], 0]
    for one, two, three in zip(codes, codes[1:], codes[2:]):
        model[one * 729 + two * 27 + three] += 1
    decoder = toxicity.Decoder(np.log((model.reshape(27, 27, 27) + 0.01) / (model.reshape(27, 27, 27).sum(axis=2, keepdims=True) + 0.27)))
    for word, spellings in {
        "ass": ["a$$", "@$$", "a$$!"],
        "dumbass": ["dumba$$", "dumb@55"],
        "idiot": ["idi07", "1d107", "i  d  i  o  t", "i/d/i/o/t", "i, d, i, o, t", "i|d|i|o|t", "i+d+i+o+t", "iiddiioott", "idiooot", "i d i o t"],
    }.items():
        for spelling in spellings:
            assert word in decoder.words(f"on the road {spelling} ran"), spelling
    assert "road" in decoder.words("the road!")
