"""Finding benchmark passages in documents with the Wu-Manber multi-pattern search over words.

The patterns are windows of consecutive benchmark words. For windows of one length, a shift
table says for every pair of words how far the search may jump when it meets the pair, so most
words of a clean document are never looked at. Where the jump is zero, the pair's bucket holds
the windows that end with it, and comparing words confirms an occurrence.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.llm.runtime import ship_package

# Characters of benchmark text whose tables one search holds; a larger benchmark is searched
# for in several such blocks, one after the other.
BLOCK_CHARS = 20_000_000

_WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall


def words(text: str | None) -> list[bytes]:
    """ASCII letters lower-cased; runs of letters, digits and non-ASCII characters."""
    return _WORDS(text.encode("utf-8", "surrogatepass").lower()) if text else []


class WindowSearch:
    """All occurrences of equally long word windows in a word list."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.longest_shift = length - self.block + 1
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, set[str]]] = defaultdict(dict)

    def add(self, window: tuple, item: str) -> None:
        for end in range(self.block, self.length + 1):
            block = window[end - self.block : end]
            shift = min(self.length - end, self.shifts.get(block, self.longest_shift))
            self.shifts[block] = shift
        self.buckets[window[-self.block :]].setdefault(window, set()).add(item)

    def find(self, text: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(first word, items) of every occurrence, in order."""
        length, block, shifts, far = self.length, self.block, self.shifts, self.longest_shift
        end = length
        while end <= len(text):
            pair = tuple(text[end - block : end])
            shift = shifts.get(pair, far)
            if not shift:
                items = self.buckets[pair].get(tuple(text[end - length : end]))
                if items:
                    yield end - length, items
                shift = 1
            end += shift


def build_searches(items: list[tuple[str, str | None]], window: int) -> list[WindowSearch]:
    """One search per window length; an item shorter than ``window`` is a window itself."""
    searches: dict[int, WindowSearch] = {}
    for item, text in items:
        found = words(text)
        length = min(window, len(found))
        if length:
            search = searches.setdefault(length, WindowSearch(length))
            for start in range(len(found) - length + 1):
                search.add(tuple(found[start : start + length]), item)
    return list(searches.values())


def find_items(text: list[bytes], searches: list[WindowSearch]) -> tuple[list, set[str]]:
    """The merged word ranges [start, end) that occurrences cover, and the items found."""
    ranges, items = [], set()
    for search in searches:
        for start, found in search.find(text):
            ranges.append((start, start + search.length))
            items |= found
    return merge_ranges(ranges), items


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


FOUND_DDL = (
    "doc_id long, text string, n_words long, "
    "ranges array<struct<start: long, end: long>>, items array<string>"
)
_RANGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _blocks(benchmark: DataFrame, window: int, id_column: str, text_column: str):
    """The searches for each block of the benchmark, built on the driver one block at a time."""
    items = benchmark.select(
        F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("item"),
        F.col(text_column).cast("string").alias("text"),
    )
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_CHARS
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        yield build_searches([tuple(row) for row in part.collect()], window)


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """Every document with its number of words and the benchmark passages in it.

    Returns ``doc_id``, ``n_words``, ``ranges`` (merged word ranges [start, end) inside any
    occurrence of a window) and ``items`` (ids of the items that occur, sorted as strings).
    Null and empty texts have no words; a benchmark item without words matches nothing, and
    rows that share an item id count as one item. An empty benchmark leaves all ranges empty.
    """
    ship_package(documents.sparkSession)

    def searching(searches: list[WindowSearch]):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes, ranges, items = [], [], []
                for text, old_ranges, old_items in zip(
                    batch.column("text").to_pylist(),
                    batch.column("ranges").to_pylist(),
                    batch.column("items").to_pylist(),
                ):
                    split = words(text)
                    found, ids = find_items(split, searches)
                    old = [(x["start"], x["end"]) for x in old_ranges]
                    merged = merge_ranges(old + found) if old else found
                    sizes.append(len(split))
                    ranges.append([{"start": a, "end": b} for a, b in merged])
                    items.append(sorted(ids.union(old_items)))
                yield pa.record_batch(
                    [
                        batch.column("doc_id"),
                        batch.column("text"),
                        pa.array(sizes, pa.int64()),
                        pa.array(ranges, _RANGES),
                        pa.array(items, pa.list_(pa.string())),
                    ],
                    names=["doc_id", "text", "n_words", "ranges", "items"],
                )

        return search

    found = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start: long, end: long>>").alias("ranges"),
        F.array().cast("array<string>").alias("items"),
    )
    for searches in _blocks(benchmark, window, item_column, text_column):
        found = found.mapInArrow(searching(searches), FOUND_DDL)
    return found.drop("text")


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """The documents that hold no window of any benchmark item, with all their columns."""
    ship_package(documents.sparkSession)

    def keeping(searches: list[WindowSearch]):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(text_column).to_pylist()
                clean = [
                    not any(next(x.find(split), None) for x in searches)
                    for split in map(words, texts)
                ]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return keep

    for searches in _blocks(benchmark, window, item_column, text_column):
        documents = documents.mapInArrow(keeping(searches), documents.schema)
    return documents
