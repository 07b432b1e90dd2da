"""Hard negatives, personal data and ranked search against brute-force versions.

All texts, vectors and personal data are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelstats.llm import hard_negatives, lexical_search, personal_data, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# ---------------------------------------------------------------- ranked search


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(UPPER))


def best_by_hand(documents: list[tuple], items: list[tuple], k: int = 10) -> Counter:
    counts = [(doc_id, Counter(words_of(text))) for doc_id, text in documents]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    n_docs, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    rows = Counter()
    for item_id, text in items:
        scored = []
        for doc_id, tf in counts:
            m = 25 + 75 * tf.total() * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                * (10**9 * tf[w] // (1000 * tf[w] + 8 * m))
                for w in words_of(text)
            )
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        rows.update(
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)
        )
    return rows


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS_PER_PASS", 15)
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdé1", k=rng.randint(1, 3))) for _ in range(120)]

    def text(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n)).replace("a b", "A-b")

    documents = [(i, text(rng.randint(1, 80))) for i in range(400)]
    documents += [(400 + i, documents[3][1]) for i in range(20)]  # ties
    documents += [(500, None), (501, ""), (502, "?! -"), (None, text(30)), (503, text(9000))]
    items = [(i, text(rng.randint(1, 25))) for i in range(35)]
    items += [(None, text(5)), (3, text(6)), (77, None), (78, ""), (79, "unheard"), (80, text(4000))]
    found = lexical_search.best_documents(
        spark.createDataFrame([(*r, 1, "x") for r in documents], "doc_id long, text string, rank int, n string").repartition(3),
        spark.createDataFrame([(*r, 2) for r in items], "item_id long, text string, score int"),
    )
    assert Counter(map(tuple, found.collect())) == best_by_hand(documents, items)


def test_search_of_a_folder(spark, odd_dir):
    tables = [
        [tuple(r) for r in spark.read.parquet(f"{odd_dir}/{name}.parquet").select(*columns).collect()]
        for name, columns in (("documents", ["doc_id", "text"]), ("benchmark", ["item_id", "text"]))
    ]
    found = queries.documents_for_items(spark, odd_dir)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == best_by_hand(*tables)


def test_search_in_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.best_documents(empty, items).count() == 0
    assert lexical_search.best_documents(empty, empty.toDF("item_id", "text")).count() == 0


# ---------------------------------------------------------------- hard negatives


def negatives_by_hand(rows: list[tuple], anchors: set, n_positives=5, n_negatives=10) -> Counter:
    usable = [
        (i, label, np.array(v, float)) for i, v, label in rows
        if v and None not in (i, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = Counter()
    for anchor_id, label, vector in usable:
        if anchor_id not in anchors:
            continue
        scored = sorted(
            (-int(vector @ v), i, other == label) for i, other, v in usable if i != anchor_id
        )
        for score, positive_id, _ in [x for x in scored if x[2]][:n_positives]:
            fitting = [
                x for x in scored if not x[2] and 30 * -score <= 100 * -x[0] <= 90 * -score
            ][:n_negatives]
            found.update(
                (anchor_id, positive_id, rank, i, -score, -s)
                for rank, (s, i, _) in enumerate(fitting, 1)
            )
    return found


@pytest.fixture
def small_trees(monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 10)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 20)


def test_negatives_equal_brute_force(spark, small_trees):
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(12, 6)) * 40
    vectors = np.floor(middles[rng.integers(0, 12, 900)] + rng.normal(size=(900, 6)) * 8)
    vectors[200:420] = vectors[200]  # copies of one vector
    vectors[500:520] = 0
    rows = [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    rows += [(2000, None, 1), (2001, [1.0] * 6, None), (None, [1.0] * 6, 1), (2002, [], 1)]
    rows += [(2003, [math.nan] + [1.0] * 5, 1), (2010, [math.inf] * 6, 1), (2020, [None] + [1.0] * 5, 1)]
    rows += [(2030, [5.0] * 6, 9)]  # an anchor without positives
    table = spark.createDataFrame(
        [(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, anchor string"
    )
    found = hard_negatives.mine_hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0)
    expected = negatives_by_hand(rows, set(range(0, 3000, 10)))
    assert len(expected) > 1000
    assert Counter(map(tuple, found.collect())) == expected


def test_negatives_of_a_folder(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    rows = []
    for r in table.select("vec_id", "embedding", "label").collect():
        vector, label = r["embedding"], r["label"]
        if vector and all(x is not None and math.isfinite(x) for x in vector):
            vector = [math.floor(256 * x) for x in vector]
        if label is not None and r["vec_id"] is not None and r["vec_id"] % 7 == 0:
            label = (label + 1) % 10
        rows.append((r["vec_id"], vector, label))
    found = queries.hard_negatives(spark, odd_dir)
    anchors = {r[0] for r in rows if r[0] is not None and r[0] % 100 == 0}
    assert Counter(map(tuple, found.collect())) == negatives_by_hand(rows, anchors)


def test_negatives_without_vectors_or_anchors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    for rows in ([], [(1, [1.0, 2.0], 3)], [(1, None, None)]):
        table = spark.createDataFrame(rows, schema)
        assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") == 0).count() == 0
        assert hard_negatives.mine_hard_negatives(table, F.lit(True)).count() == 0


def test_no_vector_lies_outside_its_node():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 5)) * rng.uniform(1, 9, (3000, 1))
    tree = hard_negatives.CoverTree.build(np.arange(3000), np.zeros(3000), vectors)
    queries = rng.normal(size=(20, 5))
    for (start, stop, _, _), centre, radius in zip(tree.nodes, tree.centres, tree.radii):
        reach = np.linalg.norm(queries, axis=1) * radius + 1e-9
        apart = np.abs(queries @ tree.vectors[start:stop].T - (queries @ centre)[:, None])
        assert (apart <= reach[:, None]).all()


# ---------------------------------------------------------------- personal data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    values = [int(x) * (1 + i % 2) for i, x in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def finds_by_hand(text: str | None) -> list[tuple]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                or kind == "phone" and 10 <= len(digits) <= 15
            ):
                found.append((kind, *m.span()))
    return sorted(found, key=lambda x: (x[1], list(PATTERNS).index(x[0])))


def test_patterns_equal_plain_search():
    rng = random.Random(1)
    for _ in range(30_000):
        text = "".join(rng.choices("a01.@-+ (9_%", k=rng.randint(1, 40)))
        assert personal_data.pattern_finds(text) == finds_by_hand(text)
    text = "x4111 1111-1111 1111 1.2.3.4.5.6.7.8 +1 (555) 010-9999"
    assert personal_data.pattern_finds(text) == finds_by_hand(text)


@pytest.mark.parametrize("text", ["1" * 200_000, "a" * 200_000 + "@b", "1 " * 100_000, "+1" + " " * 200_000])
def test_patterns_take_linear_time(text):
    personal_data.pattern_finds(text)


def test_model_finds_unusual_forms_and_leaves_harmless_numbers_alone():
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdeior", k=6)) for _ in range(200)) for _ in range(50)]
    model = personal_data.train(texts)
    found = wrong = private = harmless = 0
    for text, kind, start, end in personal_data.training_passages(texts, 1500, seed=77):
        spans = [x[:3] for x in personal_data.scan(text, model, 3.0) if x[3] is not None]
        private += kind is not None
        harmless += kind is None
        found += kind is not None and (kind, start, end) in spans
        wrong += kind is None and bool(spans)
    assert found > 0.6 * private
    assert wrong < 0.02 * harmless


def test_personal_data_of_a_folder(spark, odd_dir):
    texts = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    expected = Counter()
    for doc_id, text in texts:
        spans = finds_by_hand(text)
        joined = ",".join(":".join(map(str, x)) for x in spans)
        kinds = Counter(x[0] for x in spans)
        expected[(doc_id, *(kinds[k] for k in PATTERNS), hashlib.sha256(joined.encode()).hexdigest())] += 1
    found = queries.personal_data_spans(spark, odd_dir).collect()
    assert Counter(tuple(r)[:6] for r in found) == expected
    for row in found:
        assert len(row["spans"].split(",")) - (not row["spans"]) == sum(row[1:5]) + row["n_by_model"]


def test_personal_data_of_odd_rows(spark):
    schema = "doc_id long, text string, spans int"
    rows = [(1, None, 1), (None, "", 2), (1, "é +1 (555) 010-9999", 3), (1, "é +1 (555) 010-9999", 3)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, schema)).collect()
    assert sorted(len(r["spans"]) for r in found) == [0, 0, 1, 1]
    assert max(found, key=lambda r: len(r["spans"]))["spans"][0][:3] == ("phone", 2, 19)
    assert personal_data.find_personal_data(spark.createDataFrame([], schema)).count() == 0
