"""All pairs of documents whose sets of word n-grams are similar, and their groups.

Documents with equal sets form a class and are compared once. Classes that agree on all MinHash
values of a band are candidates. Their remaining values are compared a part at a time, and a pair
is dropped as soon as the posterior probability that it reaches the threshold falls below a
tolerance. The Jaccard similarity of the pairs left is computed exactly. A pair is looked at only
in the first band in which both agree, so nothing is counted twice.

Large groups are cut into tiles of two blocks of members each, which spread over the cluster. A
tile returns a row per member with its number of links and one neighbour that keeps the group
connected, never the pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.llm.runtime import ship_package, tidy
from panelstats.llm.runtime import values as values_of
from panelstats.session import join_small, materialize

BANDS = 12
BAND_ROWS = 3
VALUES = BANDS * BAND_ROWS
# Members of one block of a large candidate group; a tile compares two blocks.
BLOCK_MEMBERS = 384
# Cells of the membership matrix that a tile multiplies at a time.
MATRIX_CELLS = 8_000_000

_FACTOR = 0x9E3779B97F4A7C15 | 1
_RNG = np.random.default_rng(20)
_MULTIPLIERS = _RNG.integers(1, 1 << 63, VALUES, dtype=np.uint64) | np.uint64(1)
_LOWER = bytes(i + 32 if 0x41 <= i <= 0x5A else i for i in range(256))
_POWERS: dict[str, np.ndarray] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < size:
        size = max(size, 1 << 16)
        for name, factor in (("up", _FACTOR), ("down", pow(_FACTOR, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"], _POWERS["down"]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words.

    Words are separated by white space and ASCII letters lower-cased. A text of fewer words has
    one run, a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    letters = np.frombuffer(b" ".join(words), np.uint8)
    up, down = _powers(len(letters) + 1)
    sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum((letters + np.uint64(1)) * up[: len(letters)])]
    )
    spaces = np.flatnonzero(letters == 32)
    starts = np.concatenate([[0], spaces + 1])
    ends = np.append(spaces, len(letters))
    hashed = _mix((sums[ends] - sums[starts]) * down[starts])
    size = min(size, len(hashed))
    runs = hashed[: len(hashed) - size + 1]
    for i in range(1, size):
        runs = _mix(runs) + hashed[i : len(hashed) - size + 1 + i]
    return np.unique(_mix(runs * np.uint64(_FACTOR)))


def signature(runs: np.ndarray) -> np.ndarray:
    """The MinHash values of a set of hashes."""
    lowest = np.full(VALUES, (1 << 64) - 1, np.uint64)
    for start in range(0, len(runs), 2048):
        part = runs[start : start + 2048]
        lowest = np.minimum(lowest, np.multiply.outer(_MULTIPLIERS, part).min(1))
    return (_mix(lowest) >> np.uint64(32)).astype(np.uint32)


def fewest_matches(n: int, threshold: float, tolerance: float) -> int:
    """The least number of equal values among ``n`` that keeps a pair.

    With a uniform prior, the similarity after ``m`` matches among ``n`` is Beta distributed, and
    reaches the threshold with the probability that n + 1 trials succeed at most ``m`` times.
    """
    chance = 0.0
    for m in range(n + 1):
        chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        if chance >= tolerance:
            return m
    return n


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets on the left with all on the right."""
    merged = np.concatenate([*left, *right])
    values, column, counts = np.unique(merged, return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    row = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in [*left, *right]])
    used = counts[column] > 1
    row, column = row[used], shared[column[used]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(left), len(right)), np.float32)
    width = max(1, MATRIX_CELLS // (len(left) + len(right)))
    for first in range(0, int(shared[-1]) + 1 if len(shared) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        matrix = np.zeros((len(left) + len(right), width), np.float32)
        matrix[row[a:b], column[a:b] - first] = 1
        total += matrix[: len(left)] @ matrix[len(left) :].T
    return total


TILE_DDL = "digest binary, links long, linked_documents long, neighbour binary"
TILE = pa.schema(
    [("digest", pa.binary()), ("links", pa.int64()), ("linked_documents", pa.int64()),
     ("neighbour", pa.binary())]
)


def _compare(threshold: float, tolerance: float):
    parts = [
        (n, fewest_matches(n, threshold, tolerance)) for n in range(BANDS, VALUES + 1, BANDS)
    ]

    def compare(key: tuple, tile: pa.Table) -> pa.Table:
        band, _, left_block, right_block = (x.as_py() for x in key)
        blocks = np.array(tile.column("block"))
        values = np.frombuffer(
            b"".join(tile.column("signature").to_pylist()), np.uint32
        ).reshape(-1, VALUES)
        sets = [np.frombuffer(x, np.uint64) for x in tile.column("runs").to_pylist()]
        left, right = np.flatnonzero(blocks == left_block), np.flatnonzero(blocks == right_block)
        pairs = np.ones((len(left), len(right)), bool)
        if left_block == right_block:
            pairs = np.triu(pairs, 1)
        # Of all pairs only those whose first common band this is.
        for earlier in range(band):
            columns = slice(earlier * BAND_ROWS, (earlier + 1) * BAND_ROWS)
            same = (values[left][:, None, columns] == values[right][None, :, columns]).all(2)
            pairs &= ~same
        x, y = np.nonzero(pairs)
        matches, seen = np.zeros(len(x), int), 0
        for n, fewest in parts:
            matches += (values[left[x], seen:n] == values[right[y], seen:n]).sum(1)
            kept = matches >= fewest
            x, y, matches, seen = x[kept], y[kept], matches[kept], n
        i, j = left[x], right[y]
        if len(x) > 50:
            overlap = _overlaps([sets[a] for a in left], [sets[b] for b in right])[x, y]
        else:
            overlap = np.array(
                [len(np.intersect1d(sets[a], sets[b], True)) for a, b in zip(i, j)], float
            )
        sizes = np.array([len(s) for s in sets])
        linked = overlap >= threshold * (sizes[i] + sizes[j] - overlap) - 1e-9
        i, j = i[linked], j[linked]
        copies = np.array(tile.column("copies"))
        n = len(sets)
        links = np.bincount(i, minlength=n) + np.bincount(j, minlength=n)
        documents = np.bincount(i, copies[j], n) + np.bincount(j, copies[i], n)
        label, before = np.arange(n), None
        while before is None or (label != before).any():
            before = label.copy()
            np.minimum.at(label, i, before[j])
            np.minimum.at(label, j, before[i])
        chosen = np.flatnonzero(links)
        digests = tile.column("digest").to_pylist()
        return pa.table(
            [
                pa.array([digests[a] for a in chosen], pa.binary()),
                pa.array(links[chosen], pa.int64()),
                pa.array(documents[chosen].astype(np.int64)),
                pa.array([digests[label[a]] for a in chosen], pa.binary()),
            ],
            schema=TILE,
        )

    return compare


def connected_groups(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, from edges (a, b).

    Alternates large-star and small-star steps: each hangs the neighbours of every node under
    the smallest of them, which takes logarithmically many rounds however long a chain is. Every
    round is written to the shared folder.
    """

    def hang(pairs: DataFrame, every: bool) -> DataFrame:
        smallest = pairs.groupBy("a").agg(F.min("b").alias("m"))
        smallest = smallest.select("a", F.least("a", "m").alias("m"))
        joined = pairs.join(smallest, "a")
        if every:
            hung = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            hung = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
                smallest.select("a", F.col("m").alias("b"))
            )
        return hung.where("a != b").distinct()

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    ordered = edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    current, before = materialize(ordered.distinct(), "edges"), None
    now = state(current)
    while now != before:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = hang(both, every=True)
        current = materialize(hang(large, every=False), "edges")
        before, now = now, state(current)
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _row_key(doc_id, text) -> F.Column:
    """Tells rows apart whose ids are missing or repeated; equal rows have equal keys."""
    return F.xxhash64(doc_id, text)


def similar_documents(
    documents: DataFrame,
    threshold: float = 0.8,
    size: int = 5,
    tolerance: float = 1e-6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every document with its near-duplicate class and its number of links.

    ``class_id`` is the smallest id among the documents that links connect with it, ``n_links``
    the number of other documents with a similarity of at least ``threshold``, copies included,
    and ``n_linked_texts`` the number of other word-run sets among them. A null or empty text has
    no runs: it is like no other document and forms its own class. Repeated rows are copies, and
    rows without an id or with the id of another text are compared like all others.
    """
    found = _classified(documents, threshold, size, tolerance, id_column, text_column)
    return found.select("doc_id", "class_id", "n_links", "n_linked_texts")


def _classified(
    documents: DataFrame, threshold: float, size: int, tolerance: float, id_column: str,
    text_column: str,
) -> DataFrame:
    """:func:`similar_documents` with each row's ``row_key`` and that of its class's first row."""
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).cast("string").alias("text"),
    ).withColumn("row_key", _row_key("doc_id", "text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, signatures, bands = [], [], []
            for text in values_of(batch.column(1)):
                runs = shingles(text, size)
                if not len(runs):
                    digests.append(None)
                    signatures.append(None)
                    bands.append(None)
                    continue
                values = signature(runs)
                digests.append(hashlib.blake2b(runs.tobytes(), digest_size=16).digest())
                signatures.append(values.tobytes())
                wide = values.reshape(BANDS, BAND_ROWS).astype(np.uint64)
                key = wide[:, 0]
                for i in range(1, BAND_ROWS):
                    key = _mix(key * np.uint64(_FACTOR)) + wide[:, i]
                bands.append(key.view(np.int64).tolist())
            yield pa.record_batch(
                [batch.column(0), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                 batch.column(2)],
                names=["doc_id", "digest", "signature", "bands", "row_key"],
            )

    described = materialize(
        texts.mapInArrow(
            tidy(describe),
            "doc_id long, digest binary, signature binary, bands array<long>, row_key long",
        ),
        "signatures",
    )
    # Rows with an id come first, then the smallest id.
    first_row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")
    classes = materialize(
        described.where("digest is not null")
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), F.min(first_row).alias("first_row"),
             F.first("signature").alias("signature"), F.first("bands").alias("bands")),
        "classes",
    )
    placed = classes.select("digest", F.posexplode("bands").alias("band", "key"))
    # Of candidate groups with the same members in several bands the first is enough.
    groups = (
        placed.groupBy("band", "key")
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("digest")).alias("members"))
        .where("n > 1")
        .groupBy("n", "members")
        .agg(F.min(F.struct("band", "key")).alias("first"))
        .select("first.band", "first.key", "n")
    )
    members = materialize(
        placed.join(groups, ["band", "key"]).select(
            "digest", "band", "key", F.ceil(F.col("n") / BLOCK_MEMBERS).alias("blocks")
        ),
        "candidates",
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text, size).tobytes() for text in values_of(batch.column(1))]
            found = pa.record_batch([batch.column(0), pa.array(found, pa.binary())],
                                    names=["digest", "runs"])
            # Different rows may share a key, if hardly ever.
            right = [
                hashlib.blake2b(runs.as_py(), digest_size=16).digest() == digest.as_py()
                for digest, runs in zip(*found.columns)
            ]
            yield found.filter(pa.array(right, pa.bool_()))

    wanted = members.select("digest").distinct().join(
        classes.select("digest", "copies", "first_row.row_key", "signature"), "digest"
    )
    wanted = materialize(wanted, "compared")
    first_texts = join_small(
        texts, wanted.select("digest", "row_key"), "row_key", "inner", 500_000
    )
    runs = (
        first_texts.select("digest", "text")
        .mapInArrow(tidy(extract), "digest binary, runs binary")
        .dropDuplicates(["digest"])
    )
    block = F.pmod(F.xxhash64("digest"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tiles = (
        members.withColumn("block", block)
        .withColumn("other", other)
        .join(runs.join(wanted.drop("row_key"), "digest"), "digest")
        .select("digest", "band", "key", F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high"), "block", "copies", "signature",
                "runs")
    )
    linked = materialize(
        tiles.groupBy("band", "key", "low", "high").applyInArrow(
            _compare(threshold, tolerance), TILE_DDL
        ),
        "links",
    )
    roots = connected_groups(
        linked.select(F.col("digest").alias("a"), F.col("neighbour").alias("b"))
    )
    totals = linked.groupBy("digest").agg(
        F.sum("links").alias("links"), F.sum("linked_documents").alias("linked_documents")
    )
    grouped = (
        classes.where("copies > 1").select("digest").unionByName(totals.select("digest"))
        .distinct()
        .join(classes.select("digest", "copies", "first_row"), "digest")
        .join(totals, "digest", "left")
        .join(roots.withColumnRenamed("node", "digest"), "digest", "left")
        .withColumn("root", F.coalesce("root", "digest"))
    )
    grouped = materialize(grouped, "groups")
    firsts = grouped.groupBy("root").agg(F.min("first_row").alias("first_row"))
    known = grouped.drop("first_row").join(firsts, "root").select(
        "digest", F.col("first_row.doc_id").alias("class_id"),
        F.col("first_row.row_key").alias("first_key"), F.coalesce("links", F.lit(0)).alias("links"),
        (F.coalesce("linked_documents", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return described.select("doc_id", "digest", "row_key").join(known, "digest", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_linked_texts"),
        "row_key",
        F.coalesce("first_key", "row_key").alias("first_key"),
    )


def keep_one_of_each_class(
    documents: DataFrame, threshold: float = 0.8, size: int = 5,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The documents without near duplicates: of each class the one with the smallest id stays.

    All columns are kept. Rows equal in id and text are not told apart; another text with the id
    of a duplicate stays.
    """
    found = _classified(documents, threshold, size, 1e-6, id_column, text_column)
    extra = found.where("row_key != first_key").select(F.col("row_key").alias("_duplicate")).distinct()
    key = _row_key(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    extra = materialize(extra, "duplicates")
    return join_small(documents, extra, key == extra["_duplicate"], "left_anti", 500_000)
