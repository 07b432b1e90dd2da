"""Scanning texts for credentials.

Three kinds come from patterns: assignments to names like ``password``, access keys and long
hexadecimal strings. A fourth, ``novel``, is found by compression: a long mixed string in a
sensitive context is compressed with a dictionary of common identifiers and of the text around
it. A name or path that code uses elsewhere costs few extra bytes; a random string costs as many
as it is long. The context is the text on both sides, and a string right after a reported one, such as
the next line of a private key, shares the context of that one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.llm.runtime import ship_package

KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_DIGIT = re.compile(r"[0-9]")
_LETTER = re.compile(r"[A-Za-z]")
_SENSITIVE = re.compile(
    r"key|token|secret|passw|pwd|credential|auth|bearer|private|session|signature|salt|cookie",
    re.IGNORECASE | re.ASCII,
)

_NO_WORDS = re.compile(r"\W*")

# Names that are common in source code and configuration files.
IDENTIFIERS = """
access account action address admin algorithm api application args array async attribute auth
await backend base bearer boolean buffer bucket build cache callback certificate class client
cloud cluster code column command comment commit config configuration connection const container
content context controller cookie count create credential data database date debug default define
delete deploy description development device directory document domain download email encoding
encrypt endpoint entry environment error event example exception export expires false field file
filter folder format function generate getenv github global group handler hash header host https
identifier image import include index init input instance integer interface internal issuer item
java json kubernetes language length library license limit linux listener local location login
manager master message metadata method migration mode model module name namespace network node
null number object offset option order output package parameter parent password path payload
permission platform policy port prefix private process production profile project property
protocol provider proxy public python query queue random record redirect reference refresh region
register release remote repository request require reset resource response result return role
root route runtime schema scope script search secret security select self server service session
setting signature socket source staging standard start state static status storage stream string
subject submit subnet success suffix system table target template terraform test text thread
timeout timestamp title token trace transaction transform true type undefined update upload url
user username utils valid value variable vendor version view volume web website window worker
write www xml yaml 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ
"""

# From about 64 characters on, Zstandard also saves on the alphabet, however random the string is.
PART_CHARS = 48

SPAN = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("novelty", pa.float64())]
)
SECRETS_DDL = (
    "doc_id long, spans array<struct<kind: string, start: long, end: long, novelty: double>>"
)


def novelty(candidate: str, before: str, after: str) -> float:
    """Extra compressed bytes per character of ``candidate``, given the text around it."""
    known = f"{IDENTIFIERS}{after}\n{before}".encode("utf-8", "replace")
    dictionary = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(
        level=6, dict_data=dictionary, write_content_size=False, write_dict_id=False
    )
    alone = len(compressor.compress(b"\n"))
    return (len(compressor.compress(candidate.encode() + b"\n")) - alone) / len(candidate)


def mean_novelty(text: str, start: int, end: int, around: int) -> float:
    """The novelty of ``text[start:end]``, compressed in parts that each know the ones before."""
    parts = -(-(end - start) // PART_CHARS)
    cuts = [start + (end - start) * i // parts for i in range(parts + 1)]
    after = text[end : end + around]
    costs = (
        novelty(text[a:b], text[max(0, a - around) : a], after) * (b - a)
        for a, b in zip(cuts, cuts[1:])
    )
    return sum(costs) / (end - start)


def scan(text: str, threshold: float = 0.85, around: int = 600) -> list[tuple]:
    """(kind, start, end, novelty) of each secret, by start and then kind; code points."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span(), None) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), None) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), None) for m in _HEX.finditer(text)]
    words = [m.span() for m in _SENSITIVE.finditer(text)]
    reported = None
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        if not (_DIGIT.search(match[0]) and _LETTER.search(match[0])):
            continue
        nearest = bisect_left(words, (max(0, start - around),))
        sensitive = nearest < len(words) and words[nearest][1] <= end + around
        follows = reported is not None and _NO_WORDS.fullmatch(text, reported, start)
        if not (sensitive or follows):
            continue
        cost = mean_novelty(text, start, end, around)
        if cost >= threshold:
            found.append(("novel", start, end, cost))
            reported = end
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(
    documents: DataFrame,
    threshold: float = 0.85,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every document with its ``spans``: kind, start, end (exclusive) and novelty.

    Positions count code points. ``threshold`` is the novelty, in compressed bytes per
    character, from which a string in a sensitive context is reported; pattern finds are always
    reported and have no novelty. Null and empty texts have no spans.
    """
    ship_package(documents.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [dict(zip(("kind", "start", "end", "novelty"), x)) for x in scan(text, threshold)]
                for text in (value or "" for value in batch.column(1).to_pylist())
            ]
            yield pa.record_batch(
                [batch.column(0), pa.array(spans, pa.list_(SPAN))], names=["doc_id", "spans"]
            )

    columns = documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return columns.mapInArrow(search, SECRETS_DDL)
