"""Regression forests grown from sums per combination of predictor values.

Every predictor is a small whole number: the place of a category's level or the interval of a
number. Training rows that agree in all of them can't be told apart by a tree, so they are summed
once, and trees grow from these sums. Their number is bounded by levels and intervals, not by the
number of rows. Tasks grow different trees.

Each tree draws as many training rows as there are, with replacement (each row's number of draws is
Poisson distributed); a drawn row counts with the mean label of its combination. A node splits where
the squared error falls most, among a few predictors drawn for it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..llm.runtime import ship_package
from ..session import materialize

TREES_DDL = "part int, tree int, predictors binary, limits binary, means binary"
# About how many trees one task grows, each task getting a copy of the combinations.
TREES_PER_TASK = 10


def grow_tree(
    codes: np.ndarray, rows: np.ndarray, means: np.ndarray, tries: int, depth: int, rng
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree as three arrays: per inner node a predictor and the largest code that goes left,
    level by level, and the mean label per node of the last level.

    ``codes`` has a line per predictor. A node without a useful split sends all rows left.
    The combinations of a node lie side by side, so deep nodes are small enough for the cache."""
    drawn = rng.poisson(rows).astype(float)
    if not drawn.any():
        drawn = rows.astype(float)
    kept = np.flatnonzero(drawn)
    inputs = len(codes)
    width, ends = int(codes.max()) + 1, np.array([0, len(kept)])
    values = [padded(codes.T).take(kept, axis=0), drawn[kept], drawn[kept] * means[kept]]
    spare = [np.empty_like(x) for x in values]
    predictors, limits = [], []
    for level in range(depth):
        nodes, (codes, weights, sums) = 1 << level, values
        tried = rng.random((nodes, inputs)).argsort(axis=1)[:, :tries]
        best, predictor, limit = np.full(nodes, 1e-12), tried[:, 0].copy(), np.full(nodes, width)
        left = None
        full = np.flatnonzero(np.diff(ends)).tolist()
        for candidate in tried.T:
            n, total = np.zeros((2, nodes, width))
            for node in full:
                here = slice(ends[node], ends[node + 1])
                code = codes[here, candidate[node]].astype(np.intp)
                n[node] = np.bincount(code, weights[here], width)
                total[node] = np.bincount(code, sums[here], width)
            n, total = n.cumsum(axis=1), total.cumsum(axis=1)
            whole = np.array([n[:, -1], total[:, -1]])
            # Weight and sum of what goes left: everything, until a split is found.
            left = whole.copy() if left is None else left
            n_right, right = n[:, -1:] - n, total[:, -1:] - total
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = total**2 / n + right**2 / n_right - total[:, -1:] ** 2 / n[:, -1:]
            gain[(n == 0) | (n_right == 0)] = 0
            at = gain.argmax(axis=1)
            found = gain[np.arange(nodes), at]
            better = np.flatnonzero(found > best)
            at = at[better]
            best[better], predictor[better], limit[better] = found[better], candidate[better], at
            left[:, better] = n[better, at], total[better, at]
        predictors.append(predictor)
        limits.append(limit)
        if level == depth - 1:
            break
        middles = ends[1:].copy()
        for node in full:
            here = slice(ends[node], ends[node + 1])
            right = codes[here, predictor[node]] > int(limit[node])
            to_right = np.flatnonzero(right)
            order = np.concatenate([np.flatnonzero(~right), to_right])
            middles[node] -= len(to_right)
            for old, new in zip(values, spare):
                old[here].take(order, axis=0, out=new[here], mode="clip")
        values, spare = spare, values
        ends = np.append(np.column_stack([ends[:-1], middles]), ends[-1])
    n, total = np.stack([left, whole - left], axis=2).reshape(2, -1)
    return np.concatenate(predictors), np.concatenate(limits), total / np.maximum(n, 1)


def padded(codes: np.ndarray) -> np.ndarray:
    """``codes`` with lines of a power of two bytes, which are moved in one step."""
    missing = (1 << (codes.shape[1] - 1).bit_length()) - codes.shape[1]
    return np.pad(codes, ((0, 0), (0, missing))) if missing else codes


def tree_means(codes: np.ndarray, predictors: np.ndarray, limits: np.ndarray, means: np.ndarray):
    """The prediction of one tree for every column of ``codes``."""
    flat, first = codes.T.ravel(), np.arange(codes.shape[1]) * len(codes)
    # Node i has the nodes 2i + 1 and 2i + 2 below it.
    node = np.zeros(len(first), dtype=np.int64)
    for _ in range(len(means).bit_length() - 1):
        code = flat.take(first + predictors.take(node, mode="clip"), mode="clip")
        right = code > limits.take(node, mode="clip")
        node = 2 * node + 1 + right
    return means.take(node - len(predictors))


def in_order(codes: np.ndarray) -> np.ndarray:
    """The places of the lines of ``codes`` when they are sorted, by the last column first."""
    width = int(codes.max(initial=0)) + 1
    if width ** codes.shape[1] >= 1 << 63:
        return np.lexsort(codes.T)
    # One whole number per line sorts faster than its columns.
    return (codes @ (width ** np.arange(codes.shape[1], dtype=np.int64))).argsort()


def grow_forest(
    encoded: DataFrame, label: str, inputs: Sequence[str], sizes: Sequence[int], tries: int,
    depth: int, seed: int,
) -> list[tuple]:
    """Grow ``sizes[i]`` trees with seed ``seed + i`` for every part i.

    ``inputs`` are the columns of codes, whole numbers from 0."""
    ship_package(encoded.sparkSession)
    tries = min(tries, len(inputs))

    sums = encoded.groupBy(*[F.col(c).cast("int").alias(c) for c in inputs]).agg(
        F.count(F.lit(1)).alias("_rows"), F.avg(label).cast("double").alias("_mean")
    )
    sums = materialize(sums, "combinations")
    largest = sums.agg(F.max(F.greatest(F.lit(0), *inputs))).first()[0] or 0
    # The smallest type that holds all codes, since every task gets a copy.
    kind = np.min_scalar_type(largest)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
            codes = np.column_stack([table[c] for c in inputs]).astype(kind)
            columns = [codes.tobytes(), table["_rows"].tobytes(), table["_mean"].tobytes()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], pa.binary()) for x in columns], ["codes", "rows", "means"]
            )

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        joined = {c: b"".join(table[c].to_pylist()) for c in ("codes", "rows", "means")}
        codes = np.frombuffer(joined["codes"], kind).reshape(-1, len(inputs))
        # The draws follow the order of the combinations.
        order = in_order(codes)
        codes = codes[order].T
        rows, means = (np.frombuffer(joined[c], t)[order] for c, t in (("rows", np.int64), ("means", float)))
        trees = []
        for part, tree in shares[table["share"][0].as_py()]:
            rng = np.random.default_rng([seed + part, tree])
            predictors, limits, values = grow_tree(codes, rows, means, tries, depth, rng)
            arrays = (predictors.astype(np.int32), limits.astype(np.int32), values)
            trees.append((part, tree, *(x.tobytes() for x in arrays)))
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        names = ["part", "tree", "predictors", "limits", "means"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*trees), kinds)], names)

    # As many tasks as all cores finish together, since trees take about the same time.
    cores = encoded.sparkSession.sparkContext.defaultParallelism
    places = [(part, tree) for part, size in enumerate(sizes) for tree in range(size)]
    tasks = min(len(places), cores * max(1, len(places) // (cores * TREES_PER_TASK)))
    shares = [places[i::tasks] for i in range(tasks)]
    packed = sums.mapInArrow(pack, "codes binary, rows binary, means binary")
    numbers = F.sequence(F.lit(0), F.lit(len(shares) - 1))
    # One task per share; hashing would deal two shares to some tasks, for which all others wait.
    spread = packed.select("*", F.explode(numbers).alias("share")).repartitionById(len(shares), "share")
    trees = spread.mapInArrow(grow, TREES_DDL).collect()
    return sorted(tuple(t) for t in trees)


class ForestModel(Model, HasInputCols, HasOutputCol, MLReadable, MLWritable):
    """Adds an array of predictions: the mean over the trees of the first part, of the first two
    parts, and so on. The last one is that of the whole forest."""

    sizes = Param(Params._dummy(), "sizes", "trees per part", TypeConverters.toListInt)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCol=None, sizes=None):
        super().__init__()
        self.trees: list[tuple] = []
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        ends = np.cumsum(self.getOrDefault("sizes"))
        trees = [
            (np.frombuffer(p, np.int32), np.frombuffer(x, np.int32), np.frombuffer(m, float))
            for _, _, p, x, m in self.trees
        ]

        def predict(*columns: pd.Series) -> pd.Series:
            codes = np.column_stack([c.to_numpy() for c in columns]).astype(np.int32)
            # Equal rows follow each other.
            new = np.append(True, (codes[1:] != codes[:-1]).any(axis=1))[: len(codes)]
            codes = codes[new].T
            total, found = np.zeros(codes.shape[1]), []
            for i, tree in enumerate(trees, start=1):
                total += tree_means(codes, *tree)
                if i in ends:
                    found.append(total / i)
            return pd.Series(list(np.array(found).T[new.cumsum() - 1]))

        inputs = [F.col(c).cast("int") for c in self.getInputCols()]
        if not dataset.isStreaming:
            # Rows that agree in all predictors meet, so that trees are followed once for them.
            tasks = 3 * dataset.sparkSession.sparkContext.defaultParallelism
            dataset = dataset.repartition(tasks, *inputs).sortWithinPartitions(*inputs)
        return dataset.withColumn(self.getOutputCol(), F.pandas_udf(predict, "array<double>")(*inputs))

    def write(self) -> ForestWriter:
        return ForestWriter(self)

    @classmethod
    def read(cls) -> ForestReader:
        return ForestReader(cls)


class ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        trees = self.sparkSession.createDataFrame(self.instance.trees, TREES_DDL)
        trees.write.parquet(f"{path}/trees")


class ForestReader(DefaultParamsReader):
    def load(self, path: str) -> ForestModel:
        model = super().load(path)
        trees = self.sparkSession.read.parquet(f"{path}/trees").collect()
        model.trees = sorted(tuple(t) for t in trees)
        return model
