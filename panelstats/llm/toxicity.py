"""A toxicity classifier on character n-grams.

Each n-gram bucket has an embedding. The embeddings of a short run of words are averaged and fed
to a linear softmax; embeddings and softmax are trained together. A document scores as its worst
run does, so one insult in a long text counts, and a misspelt insult still shares most of its
n-grams with the spellings seen in training.

The softmax has two classes, so the gradient of every embedding points along the difference of
the class weights. Training and scoring therefore need one number per n-gram, not a vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.llm.runtime import ship_package, tidy

BUCKET_BITS = 18
DIMENSIONS = 12
NGRAMS = (3, 4, 5, 6)
RUN_WORDS = 4
# Characters scored at a time; a worker needs about 50 bytes for each.
BLOCK_CHARS = 400_000
# Runs in one training step below which an n-gram counts as seldom seen.
SELDOM = 30.0

# Letters are lower-cased, digits and non-ASCII bytes stay, everything else separates words.
_CLEAN = bytes(
    i + 32
    if 0x41 <= i <= 0x5A
    else i
    if i >= 0x80 or 0x30 <= i <= 0x39 or 0x61 <= i <= 0x7A
    else 32
    for i in range(256)
)


def _runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cleaned bytes of all texts, the start of each word run, and the runs per text."""
    data, starts, counts, offset = [b" "], [], [], 1
    for text in texts:
        clean = b" ".join(text.encode("utf-8", "replace").translate(_CLEAN).split()) + b" "
        # Every word is followed by a space; a run begins at the space before its first word.
        spaces = np.flatnonzero(np.frombuffer(clean, np.uint8) == 32) if len(clean) > 1 else []
        first = np.concatenate([[-1], spaces[:-1]])[::RUN_WORDS] + offset if len(spaces) else []
        data.append(clean)
        starts.append(first)
        counts.append(len(first))
        offset += len(clean)
    return (
        np.frombuffer(b"".join(data) + b" " * max(NGRAMS), np.uint8),
        np.concatenate([*starts, []]).astype(np.int64),
        np.array(counts, np.int64),
    )


def _ngrams(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the bucket at every position and whether it lies in one word."""
    size = len(letters) - max(NGRAMS)
    wide = letters.astype(np.uint32)
    inside = letters != 32
    hashed = wide[:size] * np.uint32(0x01000193) ^ wide[1 : size + 1]
    valid = inside[1 : size + 1]
    for n in range(3, max(NGRAMS) + 1):
        hashed = hashed * np.uint32(0x01000193) ^ wide[n - 1 : n - 1 + size]
        if n > 3:
            valid = valid & inside[n - 2 : n - 2 + size]
        if n in NGRAMS:
            mixed = (hashed + np.uint32(n)) * np.uint32(0x9E3779B1)
            yield mixed >> np.uint32(32 - BUCKET_BITS), valid

# The logarithm of the odds that a text is toxic where nothing speaks for it.
NOT_TOXIC = -30.0


@dataclass
class ToxicityModel:
    """Bucket weights (embedding times class difference) and the calibration of the worst run."""

    weights: np.ndarray
    calibration: tuple[float, float, float]

    def run_scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        letters, starts, counts = _runs(texts)
        if not len(starts):
            return np.zeros(0, np.float32), counts
        total = np.zeros(len(letters) - max(NGRAMS), np.float32)
        number = np.zeros(len(total), np.float32)
        for buckets, valid in _ngrams(letters):
            total += self.weights[buckets] * valid
            number += valid
        sums = np.add.reduceat(total, starts) / np.maximum(np.add.reduceat(number, starts), 1)
        return sums, counts

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic; 0 for a text without words."""
        runs, counts = self.run_scores(texts)
        worst = np.zeros(len(texts))
        if len(runs):
            filled = counts > 0
            first = np.concatenate([[0], np.cumsum(counts[filled])[:-1]])
            worst[filled] = np.maximum.reduceat(runs, first)
        a, b, c = self.calibration
        logits = a + b * worst + c * np.log1p(counts)
        return np.where(counts > 0, 1 / (1 + np.exp(-np.clip(logits, -30, 30))), 0.0)


def _features(texts: list[str], keep: float, rng) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets and run numbers of the n-grams in a random share of the runs; runs per text."""
    letters, starts, counts = _runs(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    chosen = rng.random(len(starts)) < keep
    run = np.cumsum(np.bincount(starts, minlength=len(letters))) - 1
    number = np.where(chosen, np.cumsum(chosen) - 1, -1)[run[: len(letters) - max(NGRAMS)]]
    buckets, runs = [], []
    for bucket, valid in _ngrams(letters):
        used = valid & (number >= 0)
        buckets.append(bucket[used].astype(np.int32))
        runs.append(number[used].astype(np.int32))
    return np.concatenate(buckets), np.concatenate(runs), owner[chosen]


def _descend(embeddings, direction, bias, buckets, runs, labels, weight, rate, squares):
    """One joint gradient step for embeddings, softmax direction and bias.

    Steps adapt to each bucket's past gradients. The floor keeps n-grams that were seen in a
    few runs only from getting the weight of those that tell the labels apart again and again.
    """
    n = len(labels)
    sizes = np.maximum(np.bincount(runs, minlength=n), 1)
    scores = np.bincount(runs, (embeddings @ direction)[buckets], minlength=n) / sizes + bias
    error = (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels) * weight
    pull = np.bincount(buckets, (error / sizes)[runs], minlength=len(embeddings))
    floor = SELDOM * weight.max() / sizes.mean()
    squares += pull**2
    step = rate * pull / np.sqrt(squares + floor**2)
    turn = pull @ embeddings
    embeddings -= np.outer(step, direction).astype(np.float32)
    direction -= 0.02 * turn / (1 + np.abs(turn))
    return bias - 0.5 * error.sum() / weight.sum()


def train(
    texts: list[str], toxic: np.ndarray, shares: np.ndarray | None = None, seed: int = 7,
    rounds: int = 5,
) -> ToxicityModel:
    """Fit the classifier on labelled texts.

    ``shares`` says how many labelled texts each text stands for, which sets the scores' scale.

    The first rounds give every run its text's label. The later ones keep, for toxic texts, the
    runs that score high so far, since most of a toxic text is harmless.

    Unless there are texts of both labels nothing can be told apart, and every text counts as
    harmless.
    """
    rng = np.random.default_rng(seed)
    size = 1 << BUCKET_BITS
    toxic = np.asarray(toxic, bool)
    if not len(toxic) or toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(size, np.float32), (NOT_TOXIC, 0, 0))
    embeddings = rng.normal(0, 0.01, (size, DIMENSIONS)).astype(np.float32)
    direction = rng.normal(0, 1, DIMENSIONS)
    direction *= 1 / np.linalg.norm(direction)
    squares, bias = np.zeros(size), 0.0
    order = rng.permutation(len(texts))
    model = ToxicityModel(np.zeros(size, np.float32), (0, 1, 0))
    for turn in range(rounds):
        for part in np.array_split(order, max(1, len(order) // 300)):
            chosen = [texts[i] for i in part]
            buckets, runs, owner = _features(chosen, 1.0, rng)
            labels = toxic[part][owner].astype(float)
            weight = np.ones(len(owner))
            if turn >= 2 and len(owner):
                scores, counts = model.run_scores(chosen)
                first = np.concatenate([[0], np.cumsum(counts)[:-1]])[counts > 0]
                worst = np.zeros(len(chosen))
                worst[counts > 0] = np.maximum.reduceat(scores, first)
                weight[(labels > 0) & (scores < 0.6 * worst[owner])] = 0
            positive, negative = weight @ labels, weight @ (1 - labels)
            if positive and negative:
                weight *= np.where(labels > 0, 0.5 / positive, 0.5 / negative)
                bias = _descend(
                    embeddings, direction, bias, buckets, runs, labels, weight, 1.0, squares
                )
        model.weights = (embeddings @ direction).astype(np.float32)
    shares = np.ones(len(texts)) if shares is None else shares / np.mean(shares)
    model.calibration = _calibrate(model, texts, toxic, shares)
    return model


def _calibrate(
    model: ToxicityModel, texts: list[str], toxic: np.ndarray, shares: np.ndarray
) -> tuple:
    """Logistic regression of the label on the worst run and the length, by Newton steps."""
    worst, length = np.zeros(len(texts)), np.zeros(len(texts))
    for i, text in enumerate(texts):
        runs, counts = model.run_scores([text])
        worst[i] = runs.max() if len(runs) else 0
        length[i] = np.log1p(counts[0])
    x = np.stack([np.ones(len(texts)), worst, length], 1)
    beta = np.zeros(3)
    ridge = np.diag([1e-3, 1e-3, 1.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (shares * p * (1 - p))[:, None]).T @ x + ridge
        beta += np.linalg.solve(hessian, x.T @ (shares * (toxic - p)) - ridge @ beta)
    return tuple(map(float, beta))


def training_texts(
    documents: DataFrame,
    labels: DataFrame,
    max_per_class: int = 2500,
    max_chars: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """A bounded sample of labelled texts: up to ``max_per_class`` of each label, by id hash.

    Returns the texts, their labels and how many labelled rows each of them stands for.

    Only texts of at most ``max_chars`` characters are used to learn from. The sample is the one
    thing that reaches the driver, and its size doesn't depend on the tables'.
    """
    marked = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    ).where("label in (0, 1)")
    chosen = None
    for value in (0, 1):
        part = marked.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id")
        part = part.limit(max_per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")
    ).where(F.length("text").between(1, max_chars))
    # At most 2 * max_per_class rows, so the sample can be sent to every executor.
    rows = texts.join(F.broadcast(chosen), "id").orderBy("id", "text").toPandas()
    toxic = rows["label"].to_numpy(int)
    total = {row["label"]: row["count"] for row in marked.groupBy("label").count().collect()}
    shares = np.array([total[x] / (toxic == x).sum() for x in toxic])
    return rows["text"].tolist(), toxic, shares


def _scored(model: ToxicityModel, batch: pa.RecordBatch, column: str) -> np.ndarray:
    scores, texts, size = [np.zeros(0)], [], 0
    for value in batch.column(column):
        texts.append(value.as_py() or "")
        size += len(texts[-1])
        if size >= BLOCK_CHARS:
            scores.append(model.scores(texts))
            texts, size = [], 0
    return np.concatenate([*scores, model.scores(texts)]) if texts else np.concatenate(scores)


def score_documents(
    documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id`` and ``score``, the probability of toxicity, for every row.

    Null and empty texts and texts without letters score 0.
    """
    ship_package(documents.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [batch.column(0), pa.array(_scored(model, batch, "text"), pa.float64())],
                names=["doc_id", "score"],
            )

    columns = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")
    )
    return columns.mapInArrow(tidy(score), "doc_id long, score double")


def remove_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3, text_column: str = "text"
) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    ship_package(documents.sparkSession)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scored(model, batch, text_column) < threshold))

    return documents.mapInArrow(tidy(keep), documents.schema)
