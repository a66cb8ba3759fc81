import unicodedata
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tenderlake.operators.graph import connected_components, pagerank


def _rows(folder):
    return pq.read_table(f"{folder}/tender_rows.parquet").to_pylist()


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_of_a_long_chain(spark):
    # Made-up chain graph: 0-1-2-...-199 plus a separate pair.
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(199)] + [("x", "y")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert set(got.values()) == {"n000", "x"}
    assert len(got) == 202


def test_scores_settle_in_few_rounds(spark):
    # Made-up path graph with weights.
    edges = [(f"n{i}", f"n{i + 1}", float(1 + i % 3)) for i in range(12)]
    df = spark.createDataFrame(edges, "src string, dst string, w double")
    scores = pagerank(df, max_rounds=45)
    assert abs(scores.agg({"score": "sum"}).first()[0] - 1) < 1e-9
