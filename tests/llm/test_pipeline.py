"""The whole corpus pipeline on a small folder of tables, with texts made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from panelstats.llm import jaccard_join
from panelstats.session import scratch_path


def prose(rng: random.Random, n: int) -> str:
    words = ["".join(rng.choices(["ka", "lo", "mi", "ter", "zu"], k=rng.randint(1, 4))) for _ in range(n)]
    return "".join(w + (". " if i % 9 == 8 else " ") for i, w in enumerate(words)).strip()


@pytest.fixture
def folder(spark):
    """Writes tables and returns their folder; ``labels`` may mark no document."""

    def write(documents, labels=(), benchmark=(), schema="doc_id long, text string"):
        path = scratch_path(spark, "corpus")
        for name, rows, columns in (
            ("documents", documents, schema),
            ("labels", labels, "doc_id long, quality int, toxic int"),
            ("benchmark", benchmark, "item_id long, text string"),
        ):
            spark.createDataFrame(list(rows), columns).write.parquet(f"{path}/{name}.parquet")
        return path

    return write


def packed_ids(spark, path) -> set:
    return {r["doc_id"] for r in corpus_pipeline.run(spark, path).select("doc_id").collect()}


def test_without_labels_no_document_is_lost(spark, folder):
    rng = random.Random(1)
    documents = [(i, prose(rng, 80)) for i in range(20)] + [(20, None), (21, "")]
    assert packed_ids(spark, folder(documents)) == set(range(22))
    labels = [(i, 1, 1) for i in range(5)]  # all toxic: nothing to compare them with
    assert packed_ids(spark, folder(documents, labels)) == set(range(22))


def test_every_stage_takes_effect(spark, folder):
    rng = random.Random(2)
    texts = [prose(rng, 120) for _ in range(60)]
    for i in range(0, 60, 3):
        texts[i] = texts[i][:300] + " vile grumpf hatred grumpf vile. " + texts[i][300:]
    item, shared = prose(rng, 30), prose(rng, 60)
    texts += [texts[1], texts[4] + " end", prose(rng, 50) + " " + item + " " + prose(rng, 50)]
    texts += [f"{prose(rng, 70)}.\n{shared}.\n{prose(rng, 70)}" for _ in range(2)]
    documents = [(i, text, len(text), "x") for i, text in enumerate(texts)]
    labels = [(i, 1, int(i % 3 == 0)) for i in range(60)]
    path = folder(documents, labels, [(1, item)], "doc_id long, text string, n_chars long, ids string")
    kept = packed_ids(spark, path)
    assert not kept & {*range(0, 60, 3), 60, 61, 62}
    assert {1, 4, 63, 64} <= kept and len(kept) >= 40


def test_empty_tables_give_no_pieces(spark, folder):
    assert packed_ids(spark, folder([])) == set()


def test_links_of_rows_with_repeated_and_missing_ids(spark):
    rng = random.Random(3)
    text, other = prose(rng, 100), prose(rng, 100)
    near = text + " more"
    rows = [(7, other), (7, text), (8, near), (None, other + " more"), (None, text), (9, prose(rng, 90))]
    expected = [(7, 1), (7, 2), (8, 2), (9, 0), (None, 1), (None, 2)]
    for order in (rows, rows[::-1], rows[3:] + rows[:3]):
        table = spark.createDataFrame(order, "doc_id long, text string").coalesce(1)
        found = jaccard_join.similar_documents(table).collect()
        links = sorted(((r["doc_id"], r["n_links"]) for r in found), key=lambda x: (x[0] is None, x))
        assert links == expected
        kept = jaccard_join.keep_one_of_each_class(table).collect()
        assert sorted(r["text"] for r in kept) == sorted([other, text, rows[-1][1]])
