"""Removing passages that other documents hold too.

Sentences count as lines, so a passage is found whether or not its line breaks survived. A hash
rolls over the lines of a text: the pieces of a text are the shortest runs of lines that are long
enough, one from every line on and one up to every line. Which runs these are depends on their own
lines alone, so two texts that share a passage of whole lines share pieces that cover all of it.

A piece that more than one holder has stays with one of them, its owner, and goes from the others,
after its lines were compared with the owner's. A holder is a text with all its copies, or whatever
a column of the documents names: with their ids, the copies of a text lose its passages too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.llm.runtime import ship_package, tidy, values
from panelstats.session import join_small, materialize

_LINE_END = re.compile(r"\n+|(?<=[.!?])\s+")
# The places of a common piece are compared in shares of about this many.
SHARE_PLACES = 2_000
_MASK = (1 << 64) - 1
_FACTOR = 0x9E3779B97F4A7C15


def split_lines(text: str) -> list[tuple[int, int]]:
    """[start, end) of every line or sentence, without the white space between them."""
    lines, start = [], 0
    for match in _LINE_END.finditer(text):
        if match.start() > start:
            lines.append((start, match.start()))
        start = match.end()
    if start < len(text):
        lines.append((start, len(text)))
    return lines


def pieces(text: str, min_chars: int) -> Iterator[tuple[int, int, int]]:
    """(hash, start, end) of the shortest runs of lines with at least ``min_chars`` characters.

    The white space between two lines counts as one character, whatever it is.
    """
    lines = split_lines(text)
    hashes = [xxhash.xxh64_intdigest(text[a:b].encode("utf-8", "replace")) for a, b in lines]
    # The window holds the lines from ``first`` on, which are too short together.
    first, value, length = 0, 0, -1
    for last, (start, end) in enumerate(lines):
        value = (value * _FACTOR + hashes[last]) & _MASK
        length += end - start + 1
        if length < min_chars and first:
            before = hashes[first - 1] * pow(_FACTOR, last - first + 1, _MASK + 1)
            yield ((value + before) & _MASK) - (1 << 63), lines[first - 1][0], end
        while first <= last and length >= min_chars:
            yield value - (1 << 63), lines[first][0], end
            value = (value - hashes[first] * pow(_FACTOR, last - first, _MASK + 1)) & _MASK
            length -= lines[first][1] - lines[first][0] + 1
            first += 1


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 50_000):
    held = []
    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema)


def same_lines(a: str, b: str) -> bool:
    """Whether two passages differ at most in the white space between their lines."""
    return a == b or [a[i:j] for i, j in split_lines(a)] == [b[i:j] for i, j in split_lines(b)]


def cut(text: str, found: list[dict]) -> str:
    """The text without the ranges whose lines equal the owner's."""
    ranges: list[list[int]] = []
    for piece in sorted(found, key=lambda x: (x["start"], x["end"])):
        start, end = piece["start"], piece["end"]
        if not same_lines(text[start:end], piece["owned"]):
            continue
        if ranges and start <= ranges[-1][1]:
            ranges[-1][1] = max(end, ranges[-1][1])
        else:
            ranges.append([start, end])
    kept, start = [], 0
    for a, b in ranges:
        kept.append(text[start:a])
        start = b + len(text[b:]) - len(text[b:].lstrip())
    return "".join([*kept, text[start:]]) if ranges else text


def remove_repeated_passages(
    documents: DataFrame,
    min_chars: int = 60,
    text_column: str = "text",
    holder_column: str | None = None,
) -> DataFrame:
    """The documents with passages of one or more lines removed that another holder owns.

    All rows and columns stay; only ``text_column`` changes. Passages below ``min_chars``
    characters are left alone, since short lines repeat by chance. Null and empty texts stay as
    they are.

    ``holder_column`` names a column of whole numbers. Documents that agree in it keep what they
    share, and of several holders of a passage the smallest owns it. Without it, or where it is
    null, equal texts are one holder.
    """
    spark = documents.sparkSession
    ship_package(spark)
    text = F.col(text_column).cast("string")
    text_id = holder = F.xxhash64(text)
    if holder_column:
        holder = F.coalesce(F.col(holder_column).cast("long"), text_id)
    texts = documents.select(holder.alias("holder"), text_id.alias("text_id"), text.alias("text"))
    found_schema = pa.schema(
        [("holder", pa.int64()), ("text_id", pa.int64()), ("piece", pa.int64()),
         ("start", pa.int32()), ("end", pa.int32())]
    )
    owned_schema = pa.schema(
        [("piece", pa.int64()), ("shares", pa.int32()), ("owned", pa.string())]
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(
            (
                (holder, text_id, *piece)
                for batch in batches
                for holder, text_id, value in zip(*map(values, batch.columns))
                for piece in pieces(value, min_chars)
            ),
            found_schema,
        )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(
            (
                (piece["piece"], piece["shares"], value[piece["start"] : piece["end"]])
                for batch in batches
                for value, owned in zip(*map(values, batch.columns))
                for piece in owned
            ),
            owned_schema,
            2_000,
        )

    found = materialize(
        texts.where("text is not null").mapInArrow(
            tidy(find), "holder long, text_id long, piece long, start int, end int"
        ),
        "pieces",
    )
    repeated = materialize(
        found.groupBy("piece")
        .agg(
            F.min("holder").alias("owner"),
            F.max("holder").alias("other"),
            F.ceil(F.count("piece") / SHARE_PLACES).cast("int").alias("shares"),
        )
        .where("owner != other")
        .select("piece", "owner", "shares"),
        "repeated",
    )
    places = materialize(join_small(found, repeated, "piece", "inner", 500_000), "places")
    owners = (
        places.where("holder = owner")
        .dropDuplicates(["piece"])
        .groupBy("holder", "text_id")
        .agg(F.collect_list(F.struct("piece", "start", "end", "shares")).alias("pieces"))
    )
    owned = (
        join_small(texts, materialize(owners, "owners"), ["holder", "text_id"], "inner", 50_000)
        .select("text", "pieces")
        .mapInArrow(tidy(extract), "piece long, shares int, owned string")
        .dropDuplicates(["piece"])
        .select("piece", "owned", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    )
    # The lists are as long as their texts, which one task holds anyway.
    removals = (
        places.where("holder != owner")
        .dropDuplicates(["holder", "text_id", "start", "end"])
        .withColumn("share", F.pmod(F.xxhash64("holder", "text_id"), "shares").cast("int"))
        .join(owned, ["piece", "share"])
        .groupBy(F.col("holder").alias("_holder"), F.col("text_id").alias("_text_id"))
        .agg(F.collect_list(F.struct("start", "end", "owned")).alias("_removals"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index(text_column)
            cleaned = [
                cut(value, found) if found else value
                for value, found in zip(
                    values(batch.column(place)), values(batch.column("_removals"))
                )
            ]
            batch = batch.drop_columns(["_removals"])
            yield batch.set_column(place, batch.schema.field(place), pa.array(cleaned, pa.string()))

    return (
        documents.withColumn("_text_id", text_id)
        .withColumn("_holder", holder)
        .join(removals, ["_holder", "_text_id"], "left")
        .select(*documents.columns, "_removals")
        .mapInArrow(tidy(remove), documents.schema)
    )
