"""A hashed maximum-entropy language model whose softmax is factored by word classes.

The probability of a word is that of its class given the words before it, times that of its slot
among the class's slots given the class and those words, times its share of the slot's tokens. A
word's class follows from its ending and its slot from a hash. The choices are softmaxes over the
same hashed features: the word before (a bigram), the word two back (a skip), and both together (a
trigram). The class is chosen in two steps, which keeps every softmax small.

Words that training holds once, or never, form a class of their own. It is shared out evenly among
those seen once and an estimate of how many words are still unseen, so that the probabilities of all
words add up to one.

Training passes over all training documents. Every task updates its own copy of the weights from
its share of the documents, and the copies are averaged, each row by how often a task met it.

Documents are read in blocks. A block asks for the corpus counts of each of its distinct words
once, so what is shuffled is far smaller than the text; training and scoring then read the blocks
without another shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.llm.runtime import ship_package, tidy
from panelstats.session import materialize

# Answers of one softmax. Two of them choose a word's class, a third its slot in the class.
WIDTH = 16
CLASSES = WIDTH * WIDTH
CELLS = CLASSES * WIDTH
# The class of words that training holds at most once; class 0 holds the end token alone.
RARE = 1
# Rows of the weight table that hashed features share.
ROWS = 1 << 17
# Weight rows that are averaged together.
SLICE = 1 << 12
# A word counts as itself in a feature from this many occurrences, below that as its ending.
CONTEXT_MIN = 4
# Characters of text in one block.
BLOCK_CHARS = 12_000_000
# Tokens per gradient update.
STEP_TOKENS = 8192
LEARNING_RATE = 1.0
END = b""

_LOWER = bytes(i + 32 if 0x41 <= i <= 0x5A else i for i in range(256))
_MARKS = b".,;:!?\"')"


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, ASCII letters lower-cased, and the end token."""
    return [*(text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split(), END]


@dataclass
class Vocabulary:
    """What the model knows of a list of words and their corpus counts."""

    cells: np.ndarray  # class * WIDTH + slot
    symbols: np.ndarray  # what stands for the word in a feature

    @classmethod
    def of(cls, words: list[bytes], totals: np.ndarray) -> Vocabulary:
        n = len(words)
        ending = np.fromiter((zlib.crc32(w.rstrip(_MARKS)[-2:]) for w in words), np.uint64, n)
        whole = np.fromiter(map(zlib.crc32, words), np.uint64, n)
        cells = (2 + ending % (CLASSES - 2)) * WIDTH + whole % WIDTH
        cells[totals < 2] = RARE * WIDTH
        cells[np.fromiter((w == END for w in words), bool, n)] = 0
        symbols = np.where(totals < CONTEXT_MIN, ending + (1 << 32), whole)
        return cls(cells.astype(np.int64), symbols)


def _hashed(symbols: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """Weight rows of ``symbols``; other salts give other rows."""
    mixed = (symbols + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= (mixed >> np.uint64(29)) + np.asarray(salt, np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed * np.uint64(0x94D049BB133111EB) >> np.uint64(40)).astype(np.int64) % ROWS


def _features(newer: np.ndarray, older: np.ndarray, question: np.ndarray) -> list[np.ndarray]:
    """Weight rows of the bigram, skip and trigram features for one question's softmax."""
    both = newer * np.uint64(0xD6E8FEB86659FD93) + older
    return [_hashed(x, 3 * question + i) for i, x in enumerate((newer, older, both))]


def unseen_words(once: int, twice: int) -> float:
    """How many words a corpus misses, from how many it holds once and twice (Chao's estimate)."""
    return once * (once - 1) / (2 * (twice + 1))


# One of the softmaxes behind a token: which tokens it is asked for, the log shares of its
# answers without any context, the features' weight rows, and the right answers.
Choice = tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]


@dataclass
class Model:
    """The weights of the features and what was counted over the whole training corpus."""

    weights: np.ndarray  # [ROWS, WIDTH]
    cell_tokens: np.ndarray  # training tokens of each cell
    rare_words: float  # words seen once or not at all, known and estimated

    def __post_init__(self) -> None:
        sizes = self.cell_tokens.reshape(CLASSES, WIDTH) + 0.01
        self.bases = []
        while len(sizes):
            shares = sizes / sizes.sum(1, keepdims=True)
            self.bases.insert(0, np.log(shares).astype(np.float32))
            # A class without words keeps a chance.
            sizes = (sizes.sum(1) + 1).reshape(-1, WIDTH) if len(sizes) > 1 else sizes[:0]

    def inside(self, totals: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Natural log probability of words with these corpus counts, given their cells."""
        share = np.maximum(totals, 1) / np.maximum(self.cell_tokens[cells], 1)
        share[cells == 0] = 1.0
        share[cells == RARE * WIDTH] = 1 / max(self.rare_words, 1.0)
        return np.log(share)

    def choices(self, cells: np.ndarray, newer: np.ndarray, older: np.ndarray) -> Iterator[Choice]:
        asked = np.arange(len(cells))
        for base, below in zip(self.bases, (CLASSES, WIDTH, 1)):
            if below == 1:  # The first classes have a single slot.
                asked = np.flatnonzero(cells >= (RARE + 1) * WIDTH)
            chosen, answers = np.divmod(cells[asked] // below, WIDTH)
            question = chosen + CLASSES * (below == 1) + CELLS * (below == CLASSES)
            yield asked, base[chosen], _features(newer[asked], older[asked], question), answers

    def scores(self, base: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
        """Log probabilities of all answers but for a constant."""
        return base + sum(self.weights.take(rows, 0) for rows in features)

    def log_probability(
        self, cells: np.ndarray, newer: np.ndarray, older: np.ndarray
    ) -> np.ndarray:
        """Natural log probability of the cell of every token after the two symbols before it."""
        found = np.zeros(len(cells))
        for asked, base, features, answers in self.choices(cells, newer, older):
            scores = self.scores(base, features)
            found[asked] += scores[np.arange(len(asked)), answers]
            found[asked] -= np.log(np.exp(scores) @ np.ones(WIDTH, np.float32))
        return found


class Learner:
    """Gradient updates of one task's copy of the weights."""

    def __init__(self, model: Model):
        self.model = replace(model, weights=model.weights.copy())
        self.squares = np.full(ROWS, 1.0, np.float32)
        self.met = np.zeros(ROWS, np.float32)
        self.slopes = np.zeros(ROWS * WIDTH, np.float32)

    def learn(self, cells: np.ndarray, newer: np.ndarray, older: np.ndarray) -> None:
        weights = self.model.weights
        for asked, base, features, answers in self.model.choices(cells, newer, older):
            error = np.exp(self.model.scores(base, features))
            error /= -(error @ np.ones((WIDTH, 1), np.float32))
            error[np.arange(len(asked)), answers] += 1
            for rows in features:
                np.add.at(self.met, rows, np.float32(1))
                places = (rows[:, None] * WIDTH + np.arange(WIDTH)).ravel()
                np.add.at(self.slopes, places, error.ravel())
                # A row that occurs again gets the same sums, and the same values, again.
                slope = self.slopes.reshape(ROWS, WIDTH).take(rows, 0)
                self.slopes.reshape(ROWS, WIDTH)[rows] = 0
                squares = self.squares[rows] + np.einsum("ij,ij->i", slope, slope)
                self.squares[rows] = squares
                slope *= (LEARNING_RATE / np.sqrt(squares))[:, None]
                # Within these bounds no sum of weights exceeds what exp can take.
                weights[rows] = np.clip(weights.take(rows, 0) + slope, -20, 20)


BLOCKS = pa.schema(
    [("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("trains", pa.list_(pa.bool_())),
     ("sizes", pa.list_(pa.int32())), ("places", pa.binary()), ("words", pa.binary())]
)
BLOCKS_DDL = (
    "block long, doc_ids array<long>, trains array<boolean>, sizes array<int>, places binary, "
    "words binary"
)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    compressor = zstandard.ZstdCompressor(level=3)
    doc_ids, trains, texts, size = [], [], [], 0

    def block() -> pa.RecordBatch:
        words: dict[bytes, int] = {}
        places, sizes = [], []
        for text in texts:
            split = tokens(text)
            sizes.append(len(split))
            places.append(
                np.fromiter((words.setdefault(x, len(words)) for x in split), np.int32, len(split))
            )
        row = (
            number, doc_ids, trains, sizes, compressor.compress(np.concatenate(places).tobytes()),
            compressor.compress(b"\n".join(words)),
        )
        return pa.record_batch([pa.array([x], f.type) for x, f in zip(row, BLOCKS)], BLOCKS)

    for batch in batches:
        for doc_id, train, text in zip(*(x.to_pylist() for x in batch.columns)):
            doc_ids.append(doc_id)
            trains.append(bool(train))
            texts.append(text)
            size += len(text or "")
            if size >= BLOCK_CHARS:
                yield block()
                doc_ids, trains, texts, size = [], [], [], 0
                number += 1
    if texts:
        yield block()


@dataclass
class Block:
    """The decompressed tokens of a block, as places in its word list."""

    sizes: np.ndarray
    places: np.ndarray
    words: list[bytes]

    @classmethod
    def unpack(cls, sizes: list[int], places: bytes, words: bytes) -> Block:
        decompress = zstandard.ZstdDecompressor().decompress
        return cls(
            np.array(sizes, np.int64), np.frombuffer(decompress(places), np.int32),
            decompress(words).split(b"\n"),
        )

    def before(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols one and two tokens back; before a document's first word there is 0."""
        own = symbols[self.places]
        starts = np.cumsum(self.sizes) - self.sizes
        one, two = np.roll(own, 1), np.roll(own, 2)
        one[starts] = two[starts] = 0
        two[starts[self.sizes > 1] + 1] = 0
        return one, two


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[dict, Block]]:
    for row in batch.to_pylist():
        yield row, Block.unpack(row["sizes"], row["places"], row["words"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every distinct word of a block how often its training documents hold it."""
    for batch in batches:
        for row, block in _blocks(batch):
            trains = np.repeat(np.array(row["trains"], bool), block.sizes)
            counts = np.bincount(block.places[trains], minlength=len(block.words))
            n = len(counts)
            for start in range(0, n, 50_000):
                part = slice(start, start + 50_000)
                yield pa.record_batch(
                    [pa.array(block.words[part], pa.binary()),
                     pa.array(np.full(len(counts[part]), row["block"], np.int64)),
                     pa.array(np.arange(start, start + len(counts[part]), dtype=np.int32)),
                     pa.array(counts[part].astype(np.int64))],
                    names=["word", "block", "place", "n"],
                )


def _attach_totals(_: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
    """The block with the corpus count of each of its words."""
    totals = np.zeros(len(answers), np.int64)
    totals[answers.column("place").to_numpy()] = answers.column("total").to_numpy()
    packed = zstandard.ZstdCompressor(level=3).compress(totals.tobytes())
    return rows.append_column("totals", pa.array([packed] * len(rows), pa.binary()))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Block, np.ndarray]]:
    for batch in batches:
        for row, block in _blocks(batch):
            totals = zstandard.ZstdDecompressor().decompress(row["totals"])
            yield row, block, np.frombuffer(totals, np.int64)


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens in every cell, from the distinct words and their corpus counts."""
    found = np.zeros(CELLS, np.int64)
    for batch in batches:
        words, totals = batch.column(0).to_pylist(), batch.column(1).to_numpy()
        np.add.at(found, Vocabulary.of(words, totals).cells, totals)
    cells = np.flatnonzero(found)
    yield pa.record_batch([pa.array(cells), pa.array(found[cells])], names=["cell", "n"])


def train(blocks: DataFrame, model: Model, tasks: int) -> Model:
    """The model after one pass of ``tasks`` learners over the training documents of ``blocks``.

    A row's change is the mean of the learners' changes, weighted by how often each met the row.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner(model)
        for row, block, totals in _counted(batches):
            known = Vocabulary.of(block.words, totals)
            newer, older = block.before(known.symbols)
            chosen = np.flatnonzero(np.repeat(np.array(row["trains"], bool), block.sizes))
            for start in range(0, len(chosen), STEP_TOKENS):
                part = chosen[start : start + STEP_TOKENS]
                learner.learn(known.cells[block.places[part]], newer[part], older[part])
        change = learner.model.weights - model.weights
        for start in range(0, ROWS, SLICE):
            part = slice(start, start + SLICE)
            if learner.met[part].any():
                yield pa.record_batch(
                    [pa.array([start], pa.int32()),
                     pa.array([change[part].astype(np.float16).tobytes()], pa.binary()),
                     pa.array([learner.met[part].tobytes()], pa.binary())],
                    names=["start", "change", "met"],
                )

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for start, change, met in zip(*(x.to_pylist() for x in batch.columns)):
                weight = np.frombuffer(met, np.float32)[:, None].astype(float)
                change = np.frombuffer(change, np.float16).reshape(SLICE, WIDTH) * weight
                total = sums.setdefault(start, [np.zeros_like(change), np.zeros_like(weight)])
                total[0] += change
                total[1] += weight
        for start, (change, weight) in sums.items():
            mean = (change / np.maximum(weight, 1)).astype(np.float32)
            yield pa.record_batch(
                [pa.array([start], pa.int32()), pa.array([mean.tobytes()], pa.binary())],
                names=["start", "change"],
            )

    changes = (
        blocks.coalesce(tasks)
        .mapInArrow(tidy(learn), "start int, change binary, met binary")
        .repartition("start")
        .mapInArrow(average, "start int, change binary")
    )
    weights = model.weights.copy()
    for start, change in changes.collect():  # The whole weight table, whatever the corpus.
        weights[start : start + SLICE] += np.frombuffer(change, np.float32).reshape(SLICE, WIDTH)
    return replace(model, weights=weights)


SCORES = pa.schema(
    [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
     ("base_score", pa.float64()), ("score", pa.float64())]
)
SCORES_DDL = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def score_corpus(
    documents: DataFrame, trains: Column, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Train on the documents for which ``trains`` holds and score all of them.

    Returns ``doc_id``, ``n_tokens`` with the end token, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (log10 probability under add-one word counts) and
    ``score`` (log10 probability under the model). A null or empty text has the
    end token only; without training documents every token is unseen. Repeated rows are counted and
    scored as often as they occur.
    """
    spark = documents.sparkSession
    ship_package(spark)
    blocks = materialize(
        documents.select(
            F.col(id_column).cast("long").alias("id"), F.coalesce(trains, F.lit(False)),
            F.col(text_column).cast("string"),
        ).mapInArrow(_read_blocks, BLOCKS_DDL),
        "blocks",
    )
    # Words meet once; both the totals and the way back to the blocks use that shuffle.
    words = blocks.mapInArrow(_count_words, "word binary, block long, place int, n long")
    words = words.repartition("word")
    totals = words.groupBy("word").agg(F.sum("n").alias("total"), F.min("block").alias("home"))
    counts = materialize(
        words.join(totals, "word").select(
            "block", "place", "total", (F.col("home") == F.col("block")).alias("first"),
            F.when(F.col("home") == F.col("block"), F.col("word")).alias("word"),
        ),
        "counts",
    )

    blocks = materialize(
        blocks.groupBy("block")
        .cogroup(counts.select("block", "place", "total").groupBy("block"))
        .applyInArrow(_attach_totals, BLOCKS_DDL + ", totals binary"),
        "counted_blocks",
    )
    known = counts.where("first and total > 0").select("word", "total")
    once, twice, n_words = known.agg(
        F.count_if(F.expr("total = 1")), F.count_if(F.expr("total = 2")), F.count("*")
    ).first()
    cell_tokens = np.zeros(CELLS)
    counted = known.mapInArrow(_count_cells, "cell long, n long").groupBy("cell")
    for cell, n in counted.agg(F.sum("n")).collect():
        cell_tokens[cell] = n
    n_tokens = int(cell_tokens.sum())
    weights = np.zeros((ROWS, WIDTH), np.float32)
    model = Model(weights, cell_tokens, once + unseen_words(once, twice))
    if n_tokens:
        # A learner reads many blocks, so that few copies of the weights are shuffled.
        tasks = max(2 * spark.sparkContext.defaultParallelism, blocks.count() // 64)
        model = train(blocks, model, tasks)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block, totals in _counted(batches):
            known = Vocabulary.of(block.words, totals)
            newer, older = block.before(known.symbols)
            places = block.places
            scores = model.inside(totals, known.cells)[places]
            for start in range(0, len(places), STEP_TOKENS):
                part = slice(start, start + STEP_TOKENS)
                scores[part] += model.log_probability(
                    known.cells[places[part]], newer[part], older[part]
                )
            base = np.log10((totals + 1) / (n_tokens + n_words + 1))
            starts = np.cumsum(block.sizes) - block.sizes
            yield pa.record_batch(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(block.sizes),
                 pa.array(np.add.reduceat((totals > 0)[places].astype(np.int64), starts)),
                 pa.array(np.add.reduceat(base[places], starts)),
                 pa.array(np.add.reduceat(scores, starts) / np.log(10))],
                schema=SCORES,
            )

    scored = blocks.mapInArrow(tidy(score), SCORES_DDL)
    return scored.withColumn("train_tokens", F.lit(n_tokens).cast("long"))
