"""Packing tokenised documents into training sequences of a fixed length.

Every partition keeps a bounded number of open windows. The next document goes to the fullest
window that still holds it (best fit). When none does, the fullest window is topped up with the
head of the document and emitted. What is left open at the end of the partitions is merged in a
second, small pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.llm.runtime import ship_package, tidy, values
from panelstats.llm.tokens import word_encoder
from panelstats.session import materialize

# Left-over tokens that one task of the merging pass takes.
MERGE_TOKENS = 16_000_000

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("ids", pa.binary()),
        ("is_open", pa.bool_()),
    ]
)
PIECES_DDL = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary, is_open boolean"
)


class OpenWindows:
    """A fixed number of open windows; a piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, length: int, windows: int, first_id: int):
        self.length = length
        self.free = [length] * windows
        self.pieces: list[list[tuple]] = [[] for _ in range(windows)]
        self.next_id = first_id
        self.rows: list[tuple] = []

    def emit(self, pieces: list[tuple], is_open: bool = False) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            row = (doc_id, start, len(ids), total, self.next_id, offset, ids.tobytes(), is_open)
            self.rows.append(row)
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id, start: int, ids, total: int) -> None:
        while len(ids) > 0:
            fitting = [x for x in self.free if x >= len(ids)]
            room = min(fitting) if fitting else min(self.free)
            window = self.free.index(room)
            head, ids = ids[:room], ids[room:]
            self.pieces[window].append((doc_id, start, head, total))
            self.free[window] -= len(head)
            start += len(head)
            if self.free[window] == 0:
                self.emit(self.pieces[window])
                self.free[window], self.pieces[window] = self.length, []

    def leave_open(self) -> None:
        for pieces in self.pieces:
            if pieces:
                self.emit(pieces, is_open=True)

    def close(self) -> None:
        """Join the open windows into full sequences; the rest gets power-of-two lengths."""
        rest = [piece for pieces in self.pieces for piece in pieces]
        left = sum(len(piece[2]) for piece in rest)
        while left:
            size = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            left -= size
            sequence = []
            while size:
                doc_id, start, ids, total = rest.pop(0)
                sequence.append((doc_id, start, ids[:size], total))
                if len(ids) > size:
                    rest.insert(0, (doc_id, start + size, ids[size:], total))
                size -= len(sequence[-1][2])
            self.emit(sequence)

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * len(PIECES)
        self.rows = []
        return pa.record_batch(
            [pa.array(x, field.type) for x, field in zip(columns, PIECES)], schema=PIECES
        )


def _pack_documents(tokenizer_path: str, end_id: int, length: int, windows: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        packer = OpenWindows(length, windows, TaskContext.get().partitionId() << 36)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for doc_id, ids in zip(doc_ids, encoder.encode(values(batch.column(1)), end_id)):
                packer.add(doc_id, 0, ids, len(ids))
                if len(packer.rows) >= 4096:
                    yield packer.take()
        packer.leave_open()
        yield packer.take()

    return pack


def _merge_open(length: int, windows: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        first_id = 1 << 62 | TaskContext.get().partitionId() << 36
        packer = OpenWindows(length, windows, first_id)
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], "<u4")
                packer.add(row["doc_id"], row["start"], ids, row["doc_tokens"])
            yield packer.take()
        packer.close()
        yield packer.take()

    return merge


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 2048,
    windows: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pieces of documents with their place in sequences of ``length`` tokens.

    One row per piece: the document's id, the piece's first token in it (``start``) and
    ``length``, the document's ``doc_tokens``, the ``sequence_id``, the ``offset`` in that
    sequence, and the token ``ids`` as little-endian unsigned 32-bit numbers. ``length`` must be
    a power of two. Sequences are full, but for the few that end the merging pass: their lengths
    are smaller powers of two, so no sequence needs padding. Each document ends with ``end_id``;
    a null or empty text has that token alone. Repeated rows are packed as often as they occur,
    and an empty table gives no rows.
    """
    if length & (length - 1):
        raise ValueError(f"length must be a power of two, not {length}")
    spark = documents.sparkSession
    ship_package(spark)
    columns = documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    packed = materialize(
        columns.mapInArrow(
            tidy(_pack_documents(tokenizer_path, end_id, length, windows)), PIECES_DDL
        ),
        "packed",
    )
    still_open = packed.where("is_open")
    left = still_open.agg(F.sum("length")).first()[0] or 0
    merged = (
        still_open.repartition(1 + left // MERGE_TOKENS)
        .sortWithinPartitions("sequence_id", "offset")
        .mapInArrow(_merge_open(length, windows), PIECES_DDL)
    )
    return packed.where("not is_open").unionByName(merged).drop("is_open")
