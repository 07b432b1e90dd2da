"""Hard negatives for training embedding models: wrong answers that score almost like right ones.

For every anchor the candidates of its own label with the highest inner products are its
positives. Its hard negatives for one of them are the best candidates of other labels whose score
lies in a window below the positive's.

Candidates are kept in cover trees. Each vector gets one more component, so that all of a tree
are equally long and a large inner product means a small distance. Centres are spread out level by
level, each farther from the others than its level's covering radius; the radius around a node's
centre bounds the inner products of all vectors below it. A search opens the most promising node
first, skips nodes that lie outside all windows or can't reach the matches already found, and
computes exact scores in the leaves.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelstats.llm.best_matches import BestMatches
from panelstats.llm.runtime import create_file, draw, open_file, shared_folder, ship_package
from panelstats.session import materialize

# Vectors in one tree, and in one leaf.
TREE_ROWS = 8_192
LEAF_ROWS = 512
CHILDREN = 16
# Vectors from which the centres of the trees are chosen.
SAMPLE_ROWS = 4_096
# Anchors searched for together, and trees that one task searches for them.
ANCHORS_PER_BLOCK = 8_192
TREES_PER_TASK = 512


def spread_out(points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``count`` centres, each the point farthest from those before; the first is point 0.

    Returns the centres' places, each point's centre and its squared distance to it. No two
    centres are nearer to each other than any point is to its own.
    """
    centres = [0]
    owner = np.zeros(len(points), np.int64)
    distance = ((points - points[0]) ** 2).sum(axis=1)
    while len(centres) < count:
        far = int(np.argmax(distance))
        if distance[far] <= 0:
            break
        to_new = ((points - points[far]) ** 2).sum(axis=1)
        closer = to_new < distance
        distance[closer], owner[closer] = to_new[closer], len(centres)
        centres.append(far)
    return np.array(centres), owner, distance


class CoverTree:
    """Vectors with ids and labels, reordered so that every node holds a range of them.

    ``nodes`` has a row per node: first and last place (exclusive), first child and number of
    children. ``centres`` and ``radii`` give each node's centre and covering radius.
    """

    FIELDS = ("ids", "labels", "vectors", "nodes", "centres", "radii")

    def __init__(self, **arrays: np.ndarray):
        for name in self.FIELDS:
            setattr(self, name, arrays[name])

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        squares = (vectors**2).sum(axis=1)
        points = np.column_stack([vectors, np.sqrt(squares.max() - squares)])
        order = np.arange(len(ids))
        nodes, centres, radii = [[0, len(ids), 0, 0]], [points[0]], [0.0]
        at = 0
        while at < len(nodes):
            start, stop = nodes[at][:2]
            rows = order[start:stop]
            here = ((points[rows] - centres[at]) ** 2).sum(axis=1)
            radii[at] = float(np.sqrt(here.max()))
            if stop - start > LEAF_ROWS and radii[at] > 0:
                chosen, owner, _ = spread_out(points[rows], CHILDREN)
                by_owner = np.argsort(owner, kind="stable")
                # The centre comes first, so it is the first centre on the next level too.
                by_owner = by_owner[np.lexsort((by_owner != chosen[owner[by_owner]], owner[by_owner]))]
                order[start:stop] = rows[by_owner]
                ends = np.cumsum(np.bincount(owner, minlength=len(chosen)))
                nodes[at][2:] = len(nodes), len(chosen)
                for centre, end, size in zip(chosen, ends, np.diff(ends, prepend=0)):
                    nodes.append([start + end - size, start + end, 0, 0])
                    centres.append(points[rows[centre]])
                    radii.append(0.0)
            at += 1
        return cls(
            ids=ids[order], labels=labels[order], vectors=vectors[order],
            nodes=np.array(nodes), centres=np.array(centres)[:, :-1], radii=np.array(radii),
        )

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{name: getattr(self, name) for name in self.FIELDS})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**arrays)

    def search(self, anchors: Anchors, best: BestMatches) -> None:
        """Offer every vector that may be among the best matches of an anchor's windows."""
        counter = 0
        queue = [(0.0, counter, 0, np.arange(len(anchors.ids)))]
        while queue:
            _, _, node, rows = heapq.heappop(queue)
            middle = anchors.vectors[rows] @ self.centres[node]
            # The slack covers rounding, so that bounds never cut off an exact score.
            reach = anchors.norms[rows] * self.radii[node] * (1 + 1e-9) + 1e-6
            reach += 1e-9 * np.abs(middle)
            needed = np.maximum(anchors.low[rows], best.weakest.reshape(anchors.low.shape)[rows])
            inside = (middle + reach)[:, None] >= needed
            inside &= (middle - reach)[:, None] <= anchors.high[rows]
            held = inside.any(axis=1)
            if not held.any():
                continue
            rows, promise = rows[held], -float((middle + reach)[held].max())
            start, stop, child, children = self.nodes[node]
            for below in range(child, child + children):
                counter += 1
                queue_entry = (promise, counter, below, rows)
                if children:
                    ahead = anchors.vectors[rows] @ self.centres[below]
                    nearest = float((ahead + anchors.norms[rows] * self.radii[below]).max())
                    queue_entry = (-nearest, counter, below, rows)
                heapq.heappush(queue, queue_entry)
            if not children:
                self._verify(anchors, rows, slice(start, stop), best)

    def _verify(self, anchors: Anchors, rows: np.ndarray, leaf: slice, best: BestMatches) -> None:
        scores = anchors.vectors[rows] @ self.vectors[leaf].T
        same = anchors.labels[rows, None] == self.labels[None, leaf]
        allowed = (same == anchors.same_label) & (anchors.ids[rows, None] != self.ids[None, leaf])
        scores[~allowed] = -np.inf
        windows = anchors.low.shape[1]
        for window in range(windows):
            low, high = anchors.low[rows, window, None], anchors.high[rows, window, None]
            fitting = np.where((scores >= low) & (scores <= high), scores, -np.inf)
            best.offer_block(rows * windows + window, fitting, self.ids[leaf])


class Anchors:
    """Anchors with the score windows in which matches are looked for."""

    def __init__(self, ids, labels, vectors, low, high, same_label: bool):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.low, self.high, self.same_label = low, high, same_label
        self.norms = np.sqrt((vectors**2).sum(axis=1))


def _matrix(column) -> np.ndarray:
    """A list column whose lists are equally long as a matrix of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1).astype(float)


def _numbers(column) -> np.ndarray:
    return column.to_numpy() if isinstance(column, pa.ChunkedArray) else column.to_numpy(
        zero_copy_only=False
    )


def usable_vectors(rows: DataFrame) -> DataFrame:
    """Rows (id, label, vector) without missing or infinite parts and of the usual length."""
    complete = rows.where(
        "id is not null and label is not null and size(vector) > 0 and "
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    usual = complete.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n")
    found = usual.first()
    return complete.where(F.size("vector") == (found["n"] if found else 0))


def plant_trees(rows: DataFrame) -> DataFrame:
    """Write all vectors as cover trees; returns the file of each.

    A tree holds vectors that share their nearest centre. A centre with more of them than a tree
    may hold, such as copies of one vector, gets several trees.
    """
    spark = rows.sparkSession
    sample = draw(rows.select("id", "vector"), F.xxhash64("id"), SAMPLE_ROWS).collect()
    points = np.array([r["vector"] for r in sorted(sample)], float)
    n_trees = -(-rows.count() // TREE_ROWS)
    centres = points[spread_out(points, min(n_trees, 256))[0]]
    lengths = (centres**2).sum(axis=1)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.argmin(lengths - 2 * _matrix(batch.column(2)) @ centres.T, axis=1)
            yield pa.record_batch(
                [*batch.columns, pa.array(cells, pa.int32())], names=[*batch.schema.names, "cell"]
            )

    placed = rows.select("id", "label", "vector").mapInArrow(
        nearest, "id long, label long, vector array<double>, cell int"
    )
    # A row per centre, 256 at most.
    sizes = placed.groupBy("cell").count().collect()
    shares = F.create_map(*[F.lit(x) for cell, n in sizes for x in (cell, -(-n // TREE_ROWS))])
    folder = shared_folder(spark, "cover_trees")

    def build(table: pa.Table) -> pa.Table:
        ids = _numbers(table["id"])
        order = np.argsort(ids, kind="stable")
        tree = CoverTree.build(
            ids[order], _numbers(table["label"])[order], _matrix(table["vector"])[order]
        )
        uri, out = create_file(folder, ".tree")
        with out:
            out.write(tree.to_bytes())
        return pa.table({"file": [uri]})

    share = F.pmod(F.xxhash64("id"), shares[F.col("cell")])
    trees = placed.withColumn("share", share).groupBy("cell", "share").applyInArrow(
        build, "file string"
    )
    return materialize(trees, "trees")


def search_trees(trees: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best vectors in every window of each anchor, ranked from 1.

    ``anchors`` has anchor (a number of its own), id, label, vector, low and high: lists of the
    windows' lowest and highest scores. Matches have the anchor's label or another one, never its
    id. Returns anchor, window, rank, match and score.
    """
    n_anchors, n_trees = anchors.count(), trees.count()
    cores = anchors.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-n_anchors // ANCHORS_PER_BLOCK))
    parts = max(1, -(-n_trees // TREES_PER_TASK), min(n_trees, cores // blocks))

    def search(anchors: pa.Table, trees: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 4
        if len(anchors) and len(trees):
            low, high = _matrix(anchors["low"]), _matrix(anchors["high"])
            queries = Anchors(
                _numbers(anchors["id"]), _numbers(anchors["label"]), _matrix(anchors["vector"]),
                low, high, same_label,
            )
            best = BestMatches(low.size, k)
            for file in trees["file"].to_pylist():
                with open_file(file) as source:
                    tree = CoverTree.from_bytes(source.read())
                tree.search(queries, best)
            query, score, match = best.found()
            row, window = np.divmod(query, low.shape[1])
            found = [_numbers(anchors["anchor"])[row], window, match, score]
        names = ["anchor", "window", "match", "score"]
        return pa.table({n: pa.array(x.astype(np.int64)) for n, x in zip(names, found)})

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    block = F.pmod(F.xxhash64("anchor"), F.lit(blocks)).cast("int")
    left = anchors.withColumn("block", block).withColumn("part", numbers(parts))
    right = trees.withColumn("part", F.pmod(F.xxhash64("file"), F.lit(parts)).cast("int"))
    right = right.withColumn("block", numbers(blocks))
    matches = (
        left.groupBy("block", "part")
        .cogroup(right.groupBy("block", "part"))
        .applyInArrow(search, "anchor long, window long, match long, score long")
    )
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "match")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Hard negatives of each anchor and positive, best first.

    Positives are the ``n_positives`` highest-scoring other vectors of the anchor's label.
    Negatives have another label and ``low_percent`` to ``high_percent`` of the positive's score,
    both included. Scores are inner products; they are exact if all components are whole numbers
    and the products stay below 2^53. Equal scores rank by smaller id.

    Ids and labels are whole numbers. Rows with a null id, label or vector, with a component that
    is null or not finite, or of another length than most take no part. Rows that repeat an
    anchor's id are never its matches. ``is_anchor`` is a condition on the input's columns; other
    columns are ignored. Without anchors, positives or fitting negatives there are no rows.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    ship_package(vectors.sparkSession)
    rows = usable_vectors(
        vectors.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(label_column).cast("long").alias("label"),
            F.col(vector_column).cast("array<double>").alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        )
    )
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    numbered = rows.where("is_anchor").withColumn("anchor", F.monotonically_increasing_id())
    anchors = materialize(numbered.drop("is_anchor"), "anchors")
    if anchors.isEmpty():
        return vectors.sparkSession.createDataFrame(
            [], ", ".join(f"{c} {'int' if c == 'rank' else 'long'}" for c in columns)
        )
    trees = plant_trees(rows)
    anywhere = {"low": "-infinity", "high": "infinity"}
    open_windows = {name: F.array(F.lit(float(x))) for name, x in anywhere.items()}
    positives = materialize(
        search_trees(trees, anchors.withColumns(open_windows), n_positives, same_label=True)
        .select("anchor", F.col("rank").alias("place"), "match", "score"),
        "positives",
    )
    # Places without a positive have a window that nothing fits.
    windows = positives.groupBy("anchor").agg(
        F.map_from_entries(F.collect_list(F.struct("place", "score"))).alias("scores")
    )

    def per_place(percent: int, rounded, missing: str) -> Column:
        return F.array(
            *[
                F.coalesce(
                    rounded(F.try_element_at("scores", F.lit(place)) * percent, 100),
                    F.lit(float(missing)),
                )
                for place in range(1, n_positives + 1)
            ]
        )

    def floor_of(x: Column, y: int) -> Column:
        return ((x - F.pmod(x, F.lit(y))) / y).cast("double")

    def ceiling_of(x: Column, y: int) -> Column:
        return ((x + F.pmod(-x, F.lit(y))) / y).cast("double")

    windowed = anchors.join(windows, "anchor").withColumns(
        {
            "low": per_place(low_percent, ceiling_of, "infinity"),
            "high": per_place(high_percent, floor_of, "-infinity"),
        }
    )
    negatives = search_trees(trees, windowed.drop("scores"), n_negatives, same_label=False)
    return (
        negatives.select(
            "anchor", (F.col("window") + 1).cast("int").alias("place"), "rank",
            F.col("match").alias("negative_id"), F.col("score").alias("negative_score"),
        )
        .join(positives, ["anchor", "place"])
        .join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor")
        .select(
            "anchor_id", F.col("match").alias("positive_id"), "rank", "negative_id",
            F.col("score").alias("positive_score"), "negative_score",
        )
    )
