"""Document fingerprints by winnowing, in DataFrame functions only.

Every run of ``k`` words is hashed. Of each window of ``w`` neighbouring hashes the smallest is
selected, the rightmost one among equals. Any passage of at least ``w + k - 1`` words that two
texts share therefore gives both a common mark. A mark holds the upper 40 bits of the hash and
the position of its run, so matches can be traced back to their places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITION_BITS = 24
_LAST = (1 << POSITION_BITS) - 1


def _let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is evaluated once however often it is used."""
    return F.transform(F.array(value), body)[0]


def winnow(text: Column, k: int = 3, w: int = 4) -> Column:
    """The marks of a text in order of position; null counts as empty, which has one mark.

    A text of fewer than ``k`` words is hashed whole. Positions beyond 2**24 words wrap around.
    """
    words = F.split(F.coalesce(text, F.lit("")), r"\s+")

    def marks(parts: Column) -> Column:
        runs = F.slice(parts, F.lit(1), F.greatest(F.lit(1), F.size(parts) - (k - 1)))

        def mark(word: Column, i: Column) -> Column:
            hashed = F.xxhash64(word, *(F.get(parts, i + j) for j in range(1, k)))
            place = F.lit(_LAST) - i.cast("long").bitwiseAND(F.lit(_LAST))
            return hashed.bitwiseAND(F.lit(~_LAST)).bitwiseOR(place)

        return F.transform(runs, mark)

    def minima(hashes: Column) -> Column:
        windows = F.slice(hashes, F.lit(1), F.greatest(F.lit(1), F.size(hashes) - (w - 1)))
        return F.transform(
            windows, lambda x, i: F.least(x, *(F.get(hashes, i + j) for j in range(1, w)))
        )

    return F.array_distinct(_let(_let(words, marks), minima))


def mark_hashes(marks: Column) -> Column:
    """The distinct hashes of a fingerprint, without their positions."""
    return F.array_distinct(F.transform(marks, lambda x: F.shiftright(x, POSITION_BITS)))


def mark_positions(marks: Column) -> Column:
    """The first word of the run behind each mark, counted from 0."""
    return F.transform(marks, lambda x: F.lit(_LAST) - x.bitwiseAND(F.lit(_LAST)))


def likeness(left: Column, right: Column) -> Column:
    """Jaccard similarity of two sets of hashes, from 0 to 1."""
    shared = F.size(F.array_intersect(left, right))
    return shared / (F.size(left) + F.size(right) - shared)


def with_next_document(
    documents: DataFrame, columns: list[str], id_column: str = "doc_id", buckets: int | None = None
) -> DataFrame:
    """Add ``next_<column>``: the values of the document with the next smaller id.

    After the smallest id comes the largest. Ids are cut into ranges whose upper ends are ids
    that occur; the document at an upper end is copied into the range above it, where it follows
    the smallest id. So each range is complete and no task sees more than one range at a time.
    """
    spark = documents.sparkSession
    n = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [(i + 1) / n for i in range(n)]
    ends = documents.agg(F.percentile_approx(id_column, shares, F.lit(50 * n))).first()[0]
    ends = sorted(set(ends or []))
    key = F.col(id_column)
    if not ends:
        return documents.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    uppers = F.array(*map(F.lit, ends))

    def halve(bounds: Column, _: Column) -> Column:
        middle = F.floor((bounds["low"] + bounds["high"]) / 2).cast("int")
        below = F.get(uppers, middle) < key
        return F.struct(
            F.when(below, middle + 1).otherwise(bounds["low"]).alias("low"),
            F.when(below, bounds["high"]).otherwise(middle).alias("high"),
        )

    whole = F.struct(F.lit(0).alias("low"), F.lit(len(ends) - 1).alias("high"))
    steps = F.sequence(F.lit(1), F.lit(max(1, len(ends).bit_length())))
    bucket = F.coalesce(F.aggregate(steps, whole, halve)["low"], F.lit(0))
    above = F.pmod(F.col("_range") + 1, F.lit(len(ends)))
    homes = F.when(
        F.get(uppers, F.col("_range")) == key,
        F.array(F.struct(F.col("_range").alias("range"), F.lit(0).alias("copy")),
                F.struct(above.alias("range"), F.lit(1).alias("copy"))),
    ).otherwise(F.array(F.struct(F.col("_range").alias("range"), F.lit(0).alias("copy"))))
    placed = documents.withColumn("_range", bucket).withColumn("_home", F.explode(homes))
    order = Window.partitionBy("_home.range").orderBy(
        "_home.copy", F.col(id_column).desc_nulls_last(), *columns
    )
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return placed.withColumns(following).where("_home.copy = 0").drop("_range", "_home")
