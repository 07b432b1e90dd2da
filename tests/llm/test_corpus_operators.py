"""The corpus operators against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import io
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from panelstats.llm import (
    decontamination,
    fingerprints,
    jaccard_join,
    language_model,
    line_dedup,
    packing,
    queries,
    secret_scan,
    token_files,
    toxicity,
    web_archive,
)

SCHEMA = "doc_id long, text string, start string, score string"
SYLLABLES = ["ka", "lo", "mi", "ter", "an", "or", "é", "zu", "pe", "ri", "dal", "sho"]


def prose(rng: random.Random, n: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]
    return "".join(w + (". " if i % 9 == 8 else " ") for i, w in enumerate(words)).strip()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts with nulls, empty and long ones, copies, near copies and clashing extra columns."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 300)) for _ in range(60)] + [prose(rng, 9000)]
    near = texts[3].split(" ")
    near[len(near) // 2] = "changed"
    texts += [None, "", " \n\t ", "a", texts[0], texts[0], texts[5].upper(), " ".join(near)]
    texts += ["Don't  stop\x1c<|endoftext|> \r\n x1,y2.,!?", "日本語 テキスト。 ΣΑΣ İ"]
    return [(i, text, "x", None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def encoded(name: str, rows: list[tuple], end_id: int) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    found = tokenizer.encode_batch([r[1] or "" for r in rows], add_special_tokens=False)
    return {row[0]: [*x.ids, end_id] for row, x in zip(rows, found)}


def test_packing_holds_every_token_once_without_padding(documents, empty, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = encoded("word_bpe_49k.json", rows, 1)
    found = packing.pack_sequences(documents, path, 1, length=256, windows=4).toPandas()
    for doc_id, pieces in found.sort_values("start").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in pieces["ids"]])
        assert ids.tolist() == expected.pop(doc_id)
        assert (pieces["doc_tokens"] == len(ids)).all()
        assert (pieces["length"].cumsum() - pieces["length"] == pieces["start"]).all()
    assert not expected
    for _, pieces in found.sort_values("offset").groupby("sequence_id"):
        assert (pieces["length"].cumsum() - pieces["length"] == pieces["offset"]).all()
        total = int(pieces["length"].sum())
        assert total <= 256 and total & (total - 1) == 0
    assert packing.pack_sequences(empty, path, 1).count() == 0


def test_token_files_give_back_all_and_selected_documents(documents, empty, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    expected = encoded("byte_bpe_50k.json", rows, 2)
    manifest = token_files.write_token_files(documents, path, 2)
    found = token_files.read_token_files(manifest).orderBy("doc_id").collect()
    start = 0
    for row in found:
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected[row["doc_id"]]
        assert row["start"] == start
        start += len(expected[row["doc_id"]])
    assert len(found) == len(rows)
    some = token_files.read_token_files(manifest, [3, 61]).collect()
    assert {x["doc_id"] for x in some} == {3, 61}
    assert token_files.read_token_files(token_files.write_token_files(empty, path, 2)).count() == 0


class _Bytes(io.BytesIO):
    def size(self) -> int:
        return len(self.getvalue())

    def close(self) -> None:
        pass


def test_damaged_token_file_is_noticed():
    stream = _Bytes()
    writer = token_files.TokenFileWriter(stream)
    writer.add(7, np.arange(50, dtype=np.uint32))
    writer.add(None, np.zeros(0, np.uint32))
    writer.close()
    whole = stream.getvalue()
    found = list(token_files.read_documents(_Bytes(whole)))
    assert [(a, b, len(c)) for a, b, c in found] == [(7, 0, 50), (None, 50, 0)]
    with pytest.raises(ValueError):
        list(token_files.read_documents(_Bytes(whole[:-1])))
    damaged = bytearray(whole)
    damaged[20] ^= 255
    with pytest.raises(Exception):
        list(token_files.read_documents(_Bytes(bytes(damaged))))


def test_benchmark_search_equals_comparing_every_window(spark, documents, empty, rows):
    texts = {r[0]: decontamination.words(r[1]) for r in rows}
    passage = b" ".join(texts[4][20:45]).decode()
    items = [(1, passage), (1, "ka lo"), (2, None), (None, "a"), (3, "absent words only here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows: dict[tuple, set[str]] = {}
    for item, text in items:
        split = decontamination.words(text)
        n = min(10, len(split))
        for i in range(len(split) - n + 1 if n else 0):
            windows.setdefault(tuple(split[i : i + n]), set()).add("" if item is None else str(item))
    for row in decontamination.find_benchmark_passages(documents, benchmark).collect():
        text, hit, found = texts[row["doc_id"]], set(), set()
        for window, ids in windows.items():
            for i in range(len(text) - len(window) + 1):
                if tuple(text[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        assert row["n_words"] == len(text) and row["items"] == sorted(found)
        assert {i for r in row["ranges"] for i in range(r["start"], r["end"])} == hit
    leak = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = decontamination.remove_contaminated(documents, leak)
    assert kept.columns == documents.columns
    assert {r[0] for r in rows} - {r["doc_id"] for r in kept.collect()} == {4}
    nothing = benchmark.where("false")
    assert decontamination.remove_contaminated(documents, nothing).count() == len(rows)
    assert decontamination.find_benchmark_passages(empty, benchmark).count() == 0


def test_similar_documents_equals_comparing_all_pairs(documents, empty, rows):
    sets = {}
    for row in rows:
        words = (row[1] or "").encode().lower().split()
        sets[row[0]] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links, root = Counter(), {i: i for i in sets}
    for a in sets:
        for b in sets:
            union = len(sets[a] | sets[b])
            if a < b and union and len(sets[a] & sets[b]) >= 0.8 * union:
                links[a] += 1
                links[b] += 1
                old, new = sorted((root[a], root[b]), reverse=True)
                root = {k: new if v == old else v for k, v in root.items()}
    found = jaccard_join.similar_documents(documents).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found} == {
        i: (root[i], links[i]) for i in sets
    }
    kept = jaccard_join.keep_one_of_each_class(documents)
    assert {r["doc_id"] for r in kept.collect()} == set(root.values())
    assert jaccard_join.similar_documents(empty).count() == 0


def test_large_groups_of_near_copies_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_MEMBERS", 16)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join([*words[:i], "new", *words[i + 1 :]]) for i in range(10, 70)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = jaccard_join.similar_documents(documents).collect()
    assert {(r["class_id"], r["n_links"], r["n_linked_texts"]) for r in found} == {(0, 59, 59)}


def test_repeated_passage_stays_in_one_text_only(spark, empty):
    rng = random.Random(3)
    passage = prose(rng, 70)
    own = [prose(rng, 80) for _ in range(12)]
    texts = [f"{own[i]}. {passage}. {prose(rng, 40)}." for i in range(10)] + own[10:] + [None, ""]
    texts += [texts[0]] * 3
    rows = [(i, text, "x", None) for i, text in enumerate(texts)]
    found = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(2))
    after = {r["doc_id"]: r["text"] for r in found.collect()}
    middle = passage[len(passage) // 3 : len(passage) // 2]
    holders = {after[i] for i in after if middle in (after[i] or "")}
    assert len(after) == len(rows) and len(holders) == 1
    assert all(after[i].startswith(own[i]) for i in range(10))
    assert [after[i] for i in range(10, 14)] == texts[10:14]
    assert after[0] == after[14] == after[15] == after[16]
    assert line_dedup.remove_repeated_passages(empty).count() == 0


def test_pieces_cover_every_shared_passage_of_whole_lines():
    rng = random.Random(17)
    for _ in range(300):
        shared = [prose(rng, rng.randint(1, 8)) + "." for _ in range(rng.randint(1, 9))]
        if len(" ".join(shared)) < 60:
            continue
        found, places = [], []
        for gap in (" ", "\n"):
            before, after = (f"{prose(rng, rng.randint(1, 20))}." for _ in range(2))
            text = f"{before} {gap.join(shared)} {after}"
            places.append((len(before) + 1, len(text) - len(after) - 1))
            found.append({x: (a, b) for x, a, b in line_dedup.pieces(text, 60)})
        for own, other, (start, end) in ((*found, places[0]), (*found[::-1], places[1])):
            covered = start
            for a, b in sorted(own[x] for x in own.keys() & other.keys()):
                assert start <= a <= covered + 1 and b <= end
                covered = max(covered, b)
            assert covered == end


def test_a_single_long_sentence_is_removed(spark):
    rng = random.Random(19)
    sentence = prose(rng, 40).replace(".", "") + "."
    rows = [(i, f"{prose(rng, 5)}. {sentence} {prose(rng, 5)}.", "x", None) for i in range(2)]
    found = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(sentence in r["text"] for r in found) == 1


def test_copies_lose_their_passages_to_the_smallest_id(spark, tmp_path):
    rng = random.Random(23)
    passage = ". ".join(prose(rng, 12) for _ in range(5)) + "."
    copied, own = f"{prose(rng, 30)}. {passage}", f"{prose(rng, 30)}."
    texts = {7: copied, 3: copied, 5: copied, 4: f"{own} {passage}", 6: None, 8: "short", 9: "short"}
    rows = [(i, text, len(text or "")) for i, text in texts.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.documents_without_repeated_passages(spark, str(tmp_path)).collect()
    after = {r["doc_id"]: (r["text"] or "").strip() for r in found}
    assert after == {3: copied, 4: own, 5: "", 6: "", 7: "", 8: "short", 9: "short"}


def test_near_copies_go_and_texts_made_of_shared_passages_are_cut(spark):
    rng = random.Random(37)
    shared = [" ".join(prose(rng, 15).replace(".", "") + "." for _ in range(4)) for _ in range(3)]
    own = [prose(rng, 200) + "." for _ in range(3)]
    words = prose(rng, 900).split(" ")
    edited = [f"new{i}" if i % 60 == 30 else word for i, word in enumerate(words)]
    texts = [f"{a} {b}" for a, b in zip(own, shared)]
    texts += [" ".join([*shared, "Only this is new."]), " ".join(words), " ".join(edited)]
    docs = spark.createDataFrame(
        [(i, text, len(text)) for i, text in enumerate(texts)], "doc_id long, text string, n_chars long"
    )
    cleaned = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    after = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert cleaned.columns == docs.columns
    assert after == dict(enumerate(texts)) | {3: "Only this is new."}
    kept = corpus_pipeline.drop_near_duplicates(spark, cleaned, "").collect()
    assert {r["doc_id"] for r in kept} == {0, 1, 2, 3, 4}


def test_a_common_passage_is_removed_alike_in_shares(spark, monkeypatch):
    rng = random.Random(11)
    passage = ". ".join(prose(rng, 12) for _ in range(8)) + "."
    rows = [(i, f"{prose(rng, 30)}. {passage} {prose(rng, 30)}.", "x", None) for i in range(60)]
    documents = spark.createDataFrame(rows, SCHEMA)
    whole = set(line_dedup.remove_repeated_passages(documents).collect())
    monkeypatch.setattr(line_dedup, "SHARE_PLACES", 7)
    assert set(line_dedup.remove_repeated_passages(documents).collect()) == whole
    assert sum(passage[200:300] in r["text"] for r in whole) == 1


def test_language_model_counts_are_exact(spark, documents, empty, rows):
    held = {r[0] for r in rows if r[0] % 4 == 1}
    texts = {r[0]: language_model.tokens(r[1]) for r in rows}
    counts = Counter(x for i in texts if i not in held for x in texts[i])
    total = sum(counts.values())
    found = language_model.score_corpus(documents, F.col("doc_id") % 4 != 1).collect()
    assert len(found) == len(rows)
    for row in found:
        text = texts[row["doc_id"]]
        base = sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in text)
        assert row["base_score"] == pytest.approx(base)
        assert (row["n_tokens"], row["train_tokens"]) == (len(text), total)
        assert row["n_known"] == sum(counts[x] > 0 for x in text)
        assert -1000 * len(text) < row["score"] < 0
    assert language_model.score_corpus(empty, F.lit(True)).count() == 0
    assert language_model.score_corpus(documents, F.lit(False)).count() == len(rows)


def test_word_probabilities_sum_to_one_and_follow_the_words_before():
    rng = random.Random(3)
    follows = {w: prose(rng, 1) for w in prose(rng, 300).split(" ")}  # Each word has one successor.
    text = " ".join(f"{w} {follows[w]}" for w in rng.choices(list(follows), k=20_000))
    split = language_model.tokens(text + " seldom")
    counts = Counter(split)
    words, totals = list(counts), np.array(list(counts.values()))
    known = language_model.Vocabulary.of(words, totals)
    cell_tokens = np.zeros(language_model.CELLS)
    np.add.at(cell_tokens, known.cells, totals)
    weights = np.zeros((language_model.ROWS, language_model.WIDTH), np.float32)
    once = sum(totals == 1) - 1  # The end token has a class of its own.
    unseen = 7
    learner = language_model.Learner(language_model.Model(weights, cell_tokens, once + unseen))
    places = np.array([words.index(w) for w in split])
    newer, older = np.roll(known.symbols[places], 1), np.roll(known.symbols[places], 2)
    for start in range(0, len(places), 1000):
        part = slice(start, start + 1000)
        learner.learn(known.cells[places[part]], newer[part], older[part])

    def chances(before: str) -> np.ndarray:
        """The probability of every known word, then that of an unseen one."""
        symbol = known.symbols[words.index(before.encode())]
        cells = np.append(known.cells, language_model.RARE * language_model.WIDTH)
        symbols = np.full(len(cells), symbol, np.uint64)
        inside = learner.model.inside(np.append(totals, 0), cells)
        return np.exp(inside + learner.model.log_probability(cells, symbols, symbols))

    sharper = 0
    for before in list(follows)[:20]:
        found = chances(before)
        # Slots that hold no word keep a sliver.
        assert 0.95 < found[:-1].sum() + unseen * found[-1] <= 1.0001
        place = words.index(follows[before].encode())
        sharper += found[place] > 5 * totals[place] / len(split)
    assert sharper >= 18


def test_word_order_helps_on_texts_not_trained_on(spark):
    rng = random.Random(8)
    follows = {w: prose(rng, 2).split(" ") for w in prose(rng, 200).split(" ")}
    texts = []
    for i in range(120):
        starts = rng.choices(list(follows), k=150)
        texts.append((i, " ".join(f"{w} {rng.choice(follows[w])}" for w in starts)))
    shuffled = [(1000 + i, " ".join(rng.sample(text.split(), 300))) for i, text in texts[::4]]
    table = spark.createDataFrame(texts + shuffled, "doc_id long, text string").repartition(2)
    trains = (F.col("doc_id") % 4 != 0) & (F.col("doc_id") < 1000)
    found = {r["doc_id"]: r for r in language_model.score_corpus(table, trains).collect()}
    for i, _ in texts[::4]:
        assert found[i]["score"] > found[i]["base_score"]
        assert found[i]["score"] > found[1000 + i]["score"]


def test_winnowing_picks_the_rightmost_smallest_hash(spark, documents, rows):
    marked = documents.select("doc_id", fingerprints.winnow(F.col("text"), 3, 4).alias("m"))
    marked = marked.select("doc_id", fingerprints.mark_positions(F.col("m")).alias("places"),
                           fingerprints.mark_hashes(F.col("m")).alias("hashes")).collect()
    found = {r["doc_id"]: r for r in marked}
    assert found[0]["hashes"] == found[65]["hashes"] and len(found) == len(rows)
    for row in marked:
        words = len((rows[row["doc_id"]][1] or "").split())
        gaps = np.diff(row["places"])
        assert len(row["places"]) >= 1 and (gaps <= 4).all() and max(row["places"]) <= max(0, words)
    same = spark.createDataFrame([("a a a a a a a a",)], "text string")
    places = same.select(fingerprints.mark_positions(fingerprints.winnow(F.col("text"), 3, 4)))
    assert places.first()[0] == [3, 4, 5]


def test_next_document_wraps_around_over_ranges(spark):
    ids = [5, 9, 11, 40, 41, 42, 1000, 7, 3]
    table = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    down = sorted(ids, reverse=True)
    for buckets in (1, 3, 20):
        found = fingerprints.with_next_document(table, ["text"], buckets=buckets).collect()
        assert {r["doc_id"]: r["next_text"] for r in found} == {
            a: f"t{b}" for a, b in zip(down, down[1:] + down[:1])
        }
    assert fingerprints.with_next_document(table.where("false"), ["text"]).count() == 0


def test_toxicity_finds_unseen_misspellings(spark):
    rng = random.Random(1)  # The insults are made-up words.
    texts, labels = [], []
    for i in range(600):
        words = prose(rng, 60).split(" ")
        if i % 3 == 0:
            words[rng.randrange(60)] = rng.choice(["grobnuxter", "vlimpozzle"])
        texts.append(" ".join(words))
        labels.append(i % 3 == 0)
    model = toxicity.train(texts, np.array(labels))
    clean, bad = prose(rng, 60), prose(rng, 30) + " grobnuxxter " + prose(rng, 30)
    documents = spark.createDataFrame(
        [(0, clean, "x", None), (1, bad, "x", None), (2, None, None, None), (3, "", "", "")], SCHEMA
    )
    score = {r["doc_id"]: r["score"] for r in toxicity.score_documents(documents, model).collect()}
    assert score[1] > 0.3 > max(score[0], score[2], score[3])
    kept = toxicity.remove_toxic(documents, model)
    assert {r["doc_id"] for r in kept.collect()} == {0, 2, 3}
    constant = toxicity.train(["a"], np.array([0]))
    assert constant.scores(["b", ""])[0] < 0.5
    assert toxicity.train([], np.array([])).scores(["b"]).shape == (1,)


def test_secret_spans(spark):
    key = "AKIA" + "Q7ZP" * 4  # All credentials here are made up for the test.
    text = f'é Password: "abc12" token="kd83hs" {key} {"0f" * 12} client_key x9QmT4vLr7ZpW2sKd8'
    found = [(kind, text[a:b]) for kind, a, b, _ in secret_scan.scan(text)]
    assert ("assign", 'token="kd83hs') in found and ("access", key) in found
    assert ("hex", "0f" * 12) in found and ("novel", "x9QmT4vLr7ZpW2sKd8") in found
    assert not any("abc12" in x for _, x in found)
    known = "x9QmT4vLr7ZpW2sKd8 = 1; client_key x9QmT4vLr7ZpW2sKd8"
    assert secret_scan.scan(known) == []
    table = spark.createDataFrame([(1, None, None, None), (2, "", None, None)], SCHEMA)
    assert [r["spans"] for r in secret_scan.find_secrets(table).collect()] == [[], []]


def test_long_random_secrets_are_novel():
    rng = random.Random(29)  # All credentials here are made up for the test.
    for alphabet, n in (("0123456789ABCDEF", 96), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 200),
                        ("ABCDEFGHIJKLMabcdefghijklm0123456789+/", 1600)):
        key = "".join(rng.choices(alphabet, k=n))
        assert [x[:3] for x in secret_scan.scan(f"client_key {key}")] == [("novel", 11, 11 + n)]
    assert secret_scan.scan(f"client_key {key[:20] * 40}") == []


def test_secrets_are_found_by_the_context_on_both_sides():
    rng = random.Random(31)  # All credentials here are made up for the test.
    alphabet = "ABCDEFGHIJKLMabcdefghijklm0123456789+/"
    lines = ["".join(rng.choices(alphabet, k=64)) for _ in range(25)]
    body = "\n".join(lines)
    filler = "plain words " * 60

    def novel(text: str) -> list[str]:
        return [text[a:b] for kind, a, b, _ in secret_scan.scan(text) if kind == "novel"]

    assert novel(f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END\n{filler}") == lines
    assert novel(f"{lines[0]} is the password") == lines[:1]
    assert novel(f"The password, {filler[:300]}, is {lines[0]}") == lines[:1]
    assert novel(f"The password {filler} {lines[0]} {filler}") == []


def test_archives_give_back_every_page(spark):
    body = "<p>" + "é" * 80 + "</p>"
    pages = [(4, "http://a/1", body), (2, "http://a/ 2\n", body), (9, None, body), (5, "u", None),
             (6, "u", ""), (7, "u", "short"), (8, "u", "short"), (10, "u", "x" * 300_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = web_archive.write_archives(table)
    found = {r["page_id"]: r for r in web_archive.read_records(index).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = found[page_id]
        assert row["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert row["payload_bytes"] == len(payload)
        assert row["refers_to"] == (2 if page_id in (4, 9) else None)
        assert row["payload"] == (None if page_id in (4, 9) else payload)
    unnamed = spark.createDataFrame([(None, None, body), *pages[:2]], table.schema)
    kept = web_archive.read_records(web_archive.write_archives(unnamed)).collect()
    assert {r["page_id"]: r["refers_to"] for r in kept} == {None: None, 2: None, 4: 2}
    one = web_archive.read_records(index.where("page_id = 7")).collect()
    assert [r["payload"] for r in one] == [b"short"]
    assert web_archive.read_records(web_archive.write_archives(table.where("false"))).count() == 0
