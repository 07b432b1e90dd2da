"""Binary token files: one zstandard frame per document and a seek table at the end.

Layout of a file: the documents' frames, each holding little-endian unsigned 32-bit token ids;
a skippable frame with the documents' ids (signed 64-bit); and the seek table of the public
seekable zstandard format, which gives each frame's compressed and uncompressed size and the
low 32 bits of the XXH64 checksum of its content. Any zstandard tool can decompress a file as
a whole; :func:`read_documents` decompresses only the documents it is asked for.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelstats.llm.runtime import (
    create_file,
    open_file,
    shared_folder,
    ship_package,
    tidy,
    values,
)
from panelstats.llm.tokens import word_encoder
from panelstats.session import materialize

# Numbers of the seekable zstandard format: skippable frames and the seek table's footer.
SEEK_TABLE_FRAME = 0x184D2A5E
DOCUMENT_IDS_FRAME = 0x184D2A50
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
FOOTER = struct.Struct("<IBI")
ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
NULL_ID = -(1 << 63)

MANIFEST_DDL = "path string, first_id long, n_documents long, n_tokens long"
MANIFEST = pa.schema(
    [("path", pa.string()), ("first_id", pa.int64()), ("n_documents", pa.int64()),
     ("n_tokens", pa.int64())]
)
TOKENS_DDL = "doc_id long, start long, ids binary"
TOKENS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


class TokenFileWriter:
    """Appends documents to an output stream and closes it with the seek table."""

    def __init__(self, stream, level: int = 3):
        self.stream = stream
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.doc_ids: list[int] = []
        self.entries: list[tuple[int, int, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        content = ids.astype("<u4").tobytes()
        frame = self.compressor.compress(content)
        self.stream.write(frame)
        self.doc_ids.append(NULL_ID if doc_id is None else doc_id)
        checksum = xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
        self.entries.append((len(frame), len(content), checksum))

    def close(self) -> None:
        doc_ids = np.array(self.doc_ids, "<i8").tobytes()
        self.stream.write(struct.pack("<II", DOCUMENT_IDS_FRAME, len(doc_ids)) + doc_ids)
        table = np.array(self.entries, ENTRY).tobytes()
        table += FOOTER.pack(len(self.entries), CHECKSUM_FLAG, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SEEK_TABLE_FRAME, len(table)) + table)
        self.stream.close()


def read_documents(
    source, wanted: Iterable[int] | None = None
) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, tokens before it in the file, its ids) of all or only the wanted documents.

    Raises ``ValueError`` when a file has no seek table or a frame's checksum differs.
    """
    size = source.size()
    source.seek(size - FOOTER.size)
    n, flags, magic = FOOTER.unpack(source.read(FOOTER.size))
    if magic != SEEKABLE_MAGIC or flags != CHECKSUM_FLAG:
        raise ValueError("not a token file: no seek table at its end")
    tail = FOOTER.size + n * ENTRY.itemsize + 8 + n * 8
    source.seek(size - tail)
    content = source.read(tail)
    doc_ids = np.frombuffer(content, "<i8", n)
    entries = np.frombuffer(content, ENTRY, n, n * 8 + 8)
    ends = np.cumsum(entries["compressed"].astype(np.int64))
    before = np.cumsum(entries["size"].astype(np.int64)) // 4
    chosen = range(n) if wanted is None else np.flatnonzero(np.isin(doc_ids, list(wanted)))
    decompressor = zstandard.ZstdDecompressor()
    for i in chosen:
        length = int(entries["compressed"][i])
        source.seek(int(ends[i]) - length)
        data = decompressor.decompress(source.read(length))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != entries["checksum"][i]:
            raise ValueError(f"the frame of document {doc_ids[i]} is damaged")
        ids = np.frombuffer(data, "<u4")
        yield None if doc_ids[i] == NULL_ID else int(doc_ids[i]), int(before[i]) - len(ids), ids


def _write(folder: str, tokenizer_path: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        writer, tokens = None, 0
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for doc_id, ids in zip(doc_ids, encoder.encode(values(batch.column(1)), end_id)):
                if writer is None:
                    path, stream = create_file(folder, ".tokens.zst")
                    writer, first = TokenFileWriter(stream), doc_id
                writer.add(doc_id, ids)
                tokens += len(ids)
        if writer is not None:
            writer.close()
            row = [[path], [first], [len(writer.doc_ids)], [tokens]]
            yield pa.record_batch([pa.array(x, f.type) for x, f in zip(row, MANIFEST)], MANIFEST)

    return write


def write_token_files(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    folder: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents into files in ascending order of their ids; returns the manifest.

    The manifest has one row per file: ``path``, ``first_id``, ``n_documents``, ``n_tokens``
    and ``start``, the tokens in all files before it. Files left by failed attempts are not in
    it. Null ids come first, a null text counts as empty, and an empty table gives no file.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = folder or shared_folder(spark, "token-files")
    written = (
        documents.select(
            F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string")
        )
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(tidy(_write(folder, tokenizer_path, end_id)), MANIFEST_DDL)
    )
    # One row per file: the only rows that meet in a single task.
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return materialize(written, "token-manifest").withColumn(
        "start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))
    )


def read_token_files(manifest: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents in the files of a manifest: ``doc_id``, ``start`` and token ``ids``.

    ``start`` counts the tokens of all documents before it, over all files. With ``doc_ids``
    only those documents are decompressed.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(*(column.to_pylist() for column in batch.columns)):
                with open_file(path) as source:
                    rows, held = [], 0
                    for doc_id, start, ids in read_documents(source, doc_ids):
                        rows.append((doc_id, base + start, ids.tobytes()))
                        held += len(ids)
                        if held > 2_000_000:
                            yield _batch(rows)
                            rows, held = [], 0
                    yield _batch(rows)

    ship_package(manifest.sparkSession)
    files = manifest.select("path", "start")
    return files.repartition(max(1, manifest.count())).mapInArrow(read, TOKENS_DDL)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(TOKENS)
    return pa.record_batch([pa.array(x, f.type) for x, f in zip(columns, TOKENS)], TOKENS)
