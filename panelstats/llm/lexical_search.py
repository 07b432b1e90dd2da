"""Exact ranked search: the documents that match each item's words best.

Documents are scored like BM25, in whole numbers: rare words weigh more, repeated words count
ever less and long documents are marked down. Each task arranges its documents and the items in
two hierarchies. A node of either holds, word by word, the largest weight of anything below it, so
the inner product of two nodes bounds the score of every pair below them. A pair of nodes whose
bound is below the weakest match kept for its items is left out whole; what is left is scored
exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstats.llm.best_matches import BestMatches
from panelstats.llm.runtime import ship_package
from panelstats.session import materialize

# Items searched for in one pass over the documents, and the bytes of their texts.
ITEMS_PER_PASS = 2_048
ITEM_BYTES_PER_PASS = 4 << 20
# Cells of a dense matrix of items or documents by words.
MATRIX_CELLS = 4_000_000
# Bytes of a text that are split into words at a time.
PIECE_BYTES = 1 << 20
DOCUMENTS_PER_LEAF = 32
LEAVES_PER_NODE = 8
ITEMS_PER_NODE = 16

# Letters and digits stay, with A-Z in lower case; every other ASCII character is a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def words(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, in lists of bounded size."""
    plain = (text or b"").translate(_WORD_BYTES)
    start = 0
    while start < len(plain):
        end = plain.find(b" ", start + PIECE_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def count_words(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document (id, text as bytes): the number of its words and how often it holds those of
    ``vocabulary``, a number per word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unknown = len(vocabulary)
        for batch in batches:
            totals, terms, counts, ends = [], [], [], [0]
            for text in batch.column(1):
                n, held = 0, np.zeros(0, np.int64)
                for some in words(text.as_py()):
                    n += len(some)
                    places = np.fromiter(
                        (vocabulary.get(x, unknown) for x in some), np.int64, len(some)
                    )
                    held = np.concatenate([held, places[places < unknown]])
                found, times = np.unique(held, return_counts=True)
                totals.append(n)
                terms.append(found)
                counts.append(times)
                ends.append(ends[-1] + len(found))
            offsets = pa.array(ends, pa.int32())
            lists = [
                pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x), pa.int32()))
                for x in (terms, counts)
            ]
            yield pa.record_batch(
                [batch.column(0), pa.array(totals, pa.int64()), *lists],
                names=["doc_id", "n", "terms", "counts"],
            )

    return documents.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


@dataclass
class ItemGroup:
    """Some items as a dense matrix over their own words, with the maxima of its nodes."""

    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    starts: np.ndarray  # the first item of each node
    maxima: np.ndarray  # the largest weight of each word below each node


def item_groups(items: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[ItemGroup]:
    """Items (words, weights) in groups of bounded size; items with the same main word are
    neighbours, which keeps the maxima low."""
    main = [terms[np.argmax(w)] if len(terms) else -1 for terms, w in items]
    order = sorted(range(len(items)), key=lambda i: main[i])
    start = 0
    while start < len(order):
        stop, held = start, set()
        while stop < len(order):
            more = held | set(items[order[stop]][0].tolist())
            if stop > start and (stop - start + 1) * len(more) > MATRIX_CELLS:
                break
            held, stop = more, stop + 1
        chosen = order[start:stop]
        terms = np.array(sorted(held), np.int64)
        largest = max((int(items[i][1].sum()) for i in chosen), default=0)
        # Doubles hold the scores exactly below 2^53; texts of some 200,000 words go beyond.
        weights = np.zeros((len(chosen), len(terms)), float if largest < 2**33 else np.int64)
        for row, i in enumerate(chosen):
            weights[row, np.searchsorted(terms, items[i][0])] = items[i][1]
        starts = np.arange(0, len(chosen), ITEMS_PER_NODE)
        yield ItemGroup(
            np.array(chosen), terms, weights, starts, np.maximum.reduceat(weights, starts)
        )
        start = stop


def search_block(
    group: ItemGroup, impacts: np.ndarray, ids: np.ndarray, best: BestMatches
) -> None:
    """Offer the documents of a dense block (impacts, a row per document) to a group's items."""
    order = np.argsort(np.argmax(impacts, axis=1), kind="stable")
    impacts, ids = impacts[order], ids[order]
    leaf_starts = np.arange(0, len(ids), DOCUMENTS_PER_LEAF)
    leaves = np.maximum.reduceat(impacts, leaf_starts)
    node_starts = np.arange(0, len(leaves), LEAVES_PER_NODE)
    nodes = np.maximum.reduceat(leaves, node_starts)

    def wanted(bounds: np.ndarray) -> np.ndarray:
        weakest = np.minimum.reduceat(best.weakest[group.items], group.starts)
        return (bounds > 0) & (bounds >= weakest[:, None])

    node_bounds = group.maxima @ nodes.T
    for node in np.argsort(-node_bounds.max(axis=0)):
        open_items = np.nonzero(wanted(node_bounds[:, [node]])[:, 0])[0]
        if not len(open_items):
            continue
        first = node_starts[node]
        below = np.arange(first, min(first + LEAVES_PER_NODE, len(leaves)))
        leaf_bounds = np.zeros((len(group.starts), len(below)))
        leaf_bounds[open_items] = group.maxima[open_items] @ leaves[below].T
        for place in np.argsort(-leaf_bounds.max(axis=0)):
            item_nodes = np.nonzero(wanted(leaf_bounds[:, [place]])[:, 0])[0]
            if not len(item_nodes):
                continue
            rows = np.concatenate(
                [np.arange(s, min(s + ITEMS_PER_NODE, len(group.items)))
                 for s in group.starts[item_nodes]]
            )
            start = leaf_starts[below[place]]
            leaf = slice(start, start + DOCUMENTS_PER_LEAF)
            scores = (group.weights[rows] @ impacts[leaf].T).astype(float)
            scores[scores <= 0] = -np.inf
            best.offer_block(group.items[rows], scores, ids[leaf])


def search_counted(
    counted: DataFrame, items: list[tuple[np.ndarray, np.ndarray]], n_documents: int,
    n_words: int, k: int,
) -> DataFrame:
    """The ``k`` best documents of each item within every task's share of the documents."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, groups = BestMatches(len(items), k), list(item_groups(items))
        size = max((int(terms.max()) + 1 for terms, _ in items if len(terms)), default=0)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            n = batch.column(1).to_numpy(zero_copy_only=False)
            lengths = pa.compute.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False)
            terms = batch.column(2).flatten().to_numpy().astype(np.int64)
            tf = batch.column(3).flatten().to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(ids)), lengths)
            slow = 25 + 75 * n * n_documents // max(n_words, 1)
            impact = 1_000_000_000 * tf // (1000 * tf + 8 * slow[owner])
            for group in groups:
                column = np.full(size, -1)
                column[group.terms] = np.arange(len(group.terms))
                step = max(DOCUMENTS_PER_LEAF, MATRIX_CELLS // max(len(group.terms), 1))
                for start in range(0, len(ids), step):
                    a, b = np.searchsorted(owner, [start, start + step])
                    places = column[terms[a:b]]
                    held = places >= 0
                    part = ids[start : start + step]
                    dense = np.zeros((len(part), len(group.terms)), group.weights.dtype)
                    dense[owner[a:b][held] - start, places[held]] = impact[a:b][held]
                    if held.any():
                        search_block(group, dense, part, best)
        item, score, doc_id = best.found()
        yield pa.record_batch(
            [pa.array(item, pa.int32()), pa.array(doc_id, pa.int64()),
             pa.array(score.astype(np.int64))],
            names=["item", "doc_id", "score"],
        )

    return counted.mapInArrow(search, "item int, doc_id long, score long")


def item_passes(items: DataFrame) -> Iterator[list]:
    """Rows (id, text as bytes), in lists that fit one pass over the documents."""
    rows, size = [], 0
    for row in items.toLocalIterator():
        if rows and (len(rows) == ITEMS_PER_PASS or size + len(row[1]) > ITEM_BYTES_PER_PASS):
            yield rows
            rows, size = [], 0
        rows.append(row)
        size += len(row[1])
    if rows:
        yield rows


def best_documents(
    documents: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item, ranked from 1.

    Words are runs of letters, digits and characters beyond ASCII, A-Z in lower case. Equal
    scores rank by smaller document id. Every row of ``items`` is an item of its own, also if its
    id is null or repeated. Null and empty texts have no words: as items they find nothing, as
    documents they are never found. A document without an id counts in the statistics but can't
    be returned. Empty tables give no rows; other columns are ignored.

    Each pass over the documents serves up to 2,048 items; its results are written.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary")
    )
    id_type = items.schema[item_id_column].dataType.simpleString()
    wanted = items.select(
        F.col(item_id_column).alias("item_id"),
        F.coalesce(F.col(item_text_column).cast("binary"), F.lit(b"")).alias("text"),
    )
    result = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for rows in item_passes(wanted):
        vocabulary: dict[bytes, int] = {}
        held = []
        for row in rows:
            places = [
                vocabulary.setdefault(x, len(vocabulary)) for some in words(row[1]) for x in some
            ]
            held.append(np.unique(np.array(places, np.int64), return_counts=True))
        counted = materialize(count_words(texts, vocabulary), "counted_words")
        n_documents, n_words = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        # At most one row per word of the items.
        holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        df = np.zeros(len(vocabulary), np.int64)
        for term, n in holders:
            df[term] = n
        weight = np.array(
            [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in df.tolist()],
            np.int64,
        )
        weighted = [(terms, times * weight[terms]) for terms, times in held]
        found = search_counted(
            counted.where("doc_id is not null"), weighted, n_documents, n_words or 0, k
        )
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        names = spark.createDataFrame(
            [(i, row[0]) for i, row in enumerate(rows)], f"item int, item_id {id_type}"
        )
        ranked = (
            found.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .join(F.broadcast(names), "item")
            .select("item_id", "rank", "doc_id", "score")
        )
        result = result.unionByName(materialize(ranked, "best_documents"))
    return result
