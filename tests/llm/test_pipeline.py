"""The stages of the corpus pipeline on small made-up documents."""

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, hits string, slot string, size int"


def made_up_documents() -> list[tuple]:
    """Invented documents with copies, a benchmark passage, NULLs, a repeated row and a very long text."""
    pick = random.Random(8)
    prose = lambda n: " ".join(f"word{pick.randint(0, 900)}" for _ in range(n))
    texts = [prose(40) for _ in range(30)]
    texts += [texts[0], texts[0], f"{prose(9)} {passage()} {prose(9)}", None, "", prose(30_000)]
    rows = [(k, t, "en", "ab"[k % 2], None, 0.5, "x", None, 1) for k, t in enumerate(texts)]
    return [*rows, rows[5], (None, "a text without an id", None, None, None, None, None, None, None)]


def passage() -> str:
    return "the quick contract notice that every benchmark item of this made up test repeats word by word"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(made_up_documents(), SCHEMA).repartition(2).write.parquet(f"{path}/documents.parquet")
    labels = [(k, 1, int(k == 3)) for k in range(0, 30, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("i1", passage()), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[s[0] for s in corpus_pipeline.STAGES])
def test_stages_handle_empty_tables_and_keep_columns(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert stage(spark, docs.where("false"), folder).count() == 0
    found = stage(spark, docs, folder)
    if name != "sharding":
        assert found.columns == docs.columns and found.count() > 0
    else:
        assert found.count() == docs.count()


def test_decisions_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda stage: Counter(r.doc_id for r in stage(spark, docs, folder).collect())
    everything = Counter(r[0] for r in made_up_documents())
    assert everything - ids(corpus_pipeline.drop_near_duplicates) == Counter([30, 31, 5])
    assert everything - ids(corpus_pipeline.drop_contaminated) == Counter([32])


def test_all_stages_in_a_row(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and not {30, 31, 32} & {r.doc_id for r in rows}
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
