import random
from statistics import median

import pytest

from tenderlake.plans.prices import exact_medians


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_exact_medians(spark, accuracy):
    pick = random.Random(3)
    groups = {
        "one": [2.5], "two": [1.0, 4.0], "ties": [1.0] * 500 + [9.0] * 499, "halves": [1.0] * 300 + [2.0] * 300,
        "many": [pick.random() for _ in range(5000)], "odd": [pick.gauss(0, 9) for _ in range(3001)],
    }
    rows = [(k, v) for k, values in groups.items() for v in values] + [("one", None), (None, 7.0), ("empty", None)]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "k string, v double").repartition(7)
    found = {r.k: r.m for r in exact_medians(table, ["k"], "v", "m", accuracy).collect()}
    assert found == {k: median(values) for k, values in groups.items()}
