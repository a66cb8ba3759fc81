"""Hard negatives against brute force, on small made-up vectors."""

import random
from collections import Counter

import numpy as np
import pytest

from tenderlake.llm import hard_negatives
from tenderlake.llm.hard_negatives import Block, _packed, possible, scores

SCHEMA = "vec_id long, label int, vector array<long>, rank string, low string"


def made_up_vectors(length: int) -> list[tuple]:
    """Invented vectors with many copies and ties, repeated ids, NULLs and another length."""
    pick = random.Random(length)
    rows = [(k, k % 3, [pick.randint(-9, 30) for _ in range(length)], "x", None) for k in range(160)]
    rows += [(200 + k, k % 2, rows[0][2], None, None) for k in range(60)]
    return [*rows, rows[4], rows[10], (None, 1, rows[0][2], "", ""), (500, None, rows[0][2], "", ""), (510, 1, None, "", ""),
            (520, 1, [None] * length, "", ""), (530, 1, [], "", ""), (540, 1, [3] * (length + 1), "", ""), (550, 0, [10**7] * length, "", "")]


def expected(rows: list[tuple], positives: int, negatives: int) -> Counter:
    usable = [r for r in rows if None not in r[:3] and r[2] and None not in r[2]]
    anchors, found = {}, Counter()
    for number, label, vector, *_ in usable:
        if number % 10 == 0:
            anchors[number] = max(anchors.get(number, ([],)), (vector, label))
    for anchor, (vector, label) in anchors.items():
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v, *_ in usable if len(v) == len(vector) and i != anchor)
        for best, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            hard = [r for r in ranked if r[2] != label and 50 * -best <= 100 * -r[0] <= 95 * -best][:negatives]
            found.update((anchor, positive, k + 1, i, -best, -score) for k, (score, i, _) in enumerate(hard))
    return found


@pytest.mark.parametrize("length, block", [(1, 2048), (6, 2048), (40, 16)])
def test_hard_negatives(spark, monkeypatch, length, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = made_up_vectors(length)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.hard_negatives(vectors, "vec_id % 10 = 0", 4, 3)
    assert Counter(map(tuple, found.collect())) == expected(rows, 4, 3)


def test_no_vectors(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), "true").count() == 0


def test_bounds_keep_every_pair_in_the_limits():
    import pyarrow as pa

    values = np.random.default_rng(3).integers(-99, 99, (80, 33))
    values[:40] += 60
    table = pa.RecordBatch.from_pydict({
        "vec_id": np.arange(80), "label": np.zeros(80, int), "vector": pa.array(list(values)), "low": pa.array([[0]] * 80), "high": pa.array([[0]] * 80),
    })
    block = Block(next(_packed([table])).to_pylist()[0], "")
    exact = scores(block, block, np.arange(80), np.arange(80))
    assert (exact == values @ values.T).all()
    least, most = np.full(80, 50_000.0), np.full(80, 120_000.0)
    kept = possible(block, block, np.ones((80, 80), bool), least, most)
    assert kept[(exact >= 50_000) & (exact <= 120_000)].all() and kept.sum() < 80 * 80
