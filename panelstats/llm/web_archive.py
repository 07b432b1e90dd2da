"""WARC archives of web pages, read through an index of their records.

Writing returns the index: path, offset, length, URL and payload digest of every record. A
reader picks the index rows it wants; they are sorted by place, neighbouring byte ranges are
joined into one read, and only those bytes leave the storage.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.llm.runtime import create_file, open_file, shared_folder, ship_package
from panelstats.session import materialize

# A read takes records up to this many bytes together, over gaps of at most MAX_GAP bytes.
MAX_READ = 8 << 20
MAX_GAP = 64 << 10
# Payloads below this size are stored again rather than referred to.
MIN_SHARED_BYTES = 100

INDEX_DDL = (
    "page_id long, url string, digest string, record_type string, path string, "
    "offset long, length long"
)
INDEX = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()),
     ("record_type", pa.string()), ("path", pa.string()), ("offset", pa.int64()),
     ("length", pa.int64())]
)
RECORDS_DDL = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary"
)
RECORDS = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
     ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
     ("payload", pa.binary())]
)
_ID = "<urn:page:{}>"
_UNSAFE = re.compile(r"[\x00-\x20\x7f<>]")


def _uri(page_id: int | None, url: str | None) -> str:
    return _UNSAFE.sub(lambda m: quote(m[0]), url) if url else _ID.format(page_id)[1:-1]


def encode_record(
    page_id: int | None, url: str | None, payload: bytes, digest: str, date: str,
    refers_to: int | None = None, refers_url: str | None = None,
) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit that leaves the payload out."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _ID.format(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", _uri(page_id, url)),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if refers_to is not None:
        headers += [
            ("WARC-Profile",
             "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", _ID.format(refers_to)),
            ("WARC-Refers-To-Target-URI", _uri(refers_to, refers_url)),
            ("WARC-Truncated", "length"),
        ]
        payload = b""
    headers.append(("Content-Length", str(len(http) + len(payload))))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return gzip.compress(head.encode() + http + payload + b"\r\n\r\n", 4, mtime=0)


def _page(record_id: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def decode_record(data: bytes) -> tuple:
    """A record's values in the order of ``RECORDS``; a damaged payload raises ``ValueError``."""
    content = zlib.decompress(data, wbits=31)
    head, _, block = content.partition(b"\r\n\r\n")
    headers = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    block = block[: int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    kind = headers["WARC-Type"]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"payload of {headers['WARC-Record-ID']} differs from its digest")
    return (
        _page(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], kind,
        _page(headers.get("WARC-Refers-To")), size, digest,
        payload if kind == "response" else None,
    )


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.record_batch([pa.array(x, f.type) for x, f in zip(columns, schema)], schema)


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, offset = None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, digest, first_id, first_url in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if stream is None:
                    path, stream = create_file(folder, ".warc.gz")
                    info = b"software: panelstats\r\nformat: WARC File Format 1.1\r\n"
                    head = (
                        f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <{path}>\r\n"
                        f"WARC-Date: {date}\r\nContent-Type: application/warc-fields\r\n"
                        f"Content-Length: {len(info)}\r\n\r\n"
                    ).encode()
                    offset = stream.write(gzip.compress(head + info + b"\r\n\r\n", mtime=0))
                refers_to = None if page_id in (None, first_id) else first_id
                data = encode_record(
                    page_id, url, html.encode("utf-8", "replace"), digest, date, refers_to,
                    first_url,
                )
                stream.write(data)
                kind = "response" if refers_to is None else "revisit"
                rows.append((page_id, url, digest, kind, path, offset, len(data)))
                offset += len(data)
            yield _batch(rows, INDEX)
        if stream is not None:
            stream.close()

    return write


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    date: str = "2020-01-01T00:00:00Z",
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write every page as a WARC record and return the index of the records.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id is stored
    as a response and the others as revisits of it. A null payload counts as empty, and a page
    without a URL gets one made of its id. A page without an id is stored whole and no page refers
    to it. ``date`` is the capture date put on the records.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rows = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url_column).cast("string").alias("url"),
        F.coalesce(F.col(html_column).cast("string"), F.lit("")).alias("html"),
    ).withColumn("digest", F.sha2("html", 256))
    # Only payloads that occur more than once need a partner; counting combines before shuffling.
    shared = (
        rows.where((F.octet_length("html") >= MIN_SHARED_BYTES) & F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", F.col("first.page_id").alias("first_id"),
                F.col("first.url").alias("first_url"))
    )
    joined = rows.join(shared, "digest", "left").select(
        "page_id", "url", "html", "digest", "first_id", "first_url"
    )
    folder = folder or shared_folder(spark, "archives")
    return materialize(joined.mapInArrow(_write(folder, date), INDEX_DDL), "archive-index")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def fetch(path: str, ranges: list[tuple[int, int]]) -> pa.RecordBatch:
        first = ranges[0][0]
        with open_file(path) as source:
            source.seek(first)
            data = source.read(sum(ranges[-1]) - first)
        rows = [decode_record(data[a - first : a - first + n]) for a, n in ranges]
        return _batch(rows, RECORDS)

    path, ranges = None, []
    for batch in batches:
        for new_path, offset, length in zip(*(x.to_pylist() for x in batch.columns)):
            if ranges and (
                new_path != path
                or offset - sum(ranges[-1]) > MAX_GAP
                or offset + length - ranges[0][0] > MAX_READ
            ):
                yield fetch(path, ranges)
                ranges = []
            path = new_path
            ranges.append((offset, length))
    if ranges:
        yield fetch(path, ranges)


def read_records(index: DataFrame) -> DataFrame:
    """The archived records that the rows of ``index`` point to, checked against their digests.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page whose response a
    revisit repeats), ``payload_bytes`` and ``payload_digest`` of the full payload, and the
    ``payload``, which is null for revisits.
    """
    ship_package(index.sparkSession)
    places = index.select("path", "offset", "length").repartitionByRange("path", "offset")
    return places.sortWithinPartitions("path", "offset").mapInArrow(_read, RECORDS_DDL)
