"""Reproducible stratified holdout with exact sizes, independent of partitioning.

The target is cut at its exact 0/25/50/75/100% quantiles (linear interpolation); the distinct
cut points give at most four strata, the first closed on both sides and the others closed on
the right. From a stratum of n rows exactly ceil(p * n) rows are drawn, those with the smallest
key md5("<seed>:<id>") (ties by id), so the draw depends only on the seed and the row ids.

Scale: approximate quantiles narrow each exact one down to a few thousandths of the rows, and only
the distinct values among these are counted and ranked. The draw looks for one cut-off key per stratum:
rows are counted per (stratum, 16-bit hash bucket), and only the rows of the bucket in which the
cut-off lies are ranked. One projection then marks every row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
# Approximate quantiles are right to one part in this many.
ACCURACY = 2000


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float] = QUARTILES) -> list[float]:
    """The exact linearly interpolated quantiles of ``col``; NULLs don't count.

    An empty column has no quantiles and gives an empty list."""
    values = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    total = values.count()
    if not total:
        return []
    places = [(total - 1) * p for p in probs]
    ranks = sorted({r for h in places for r in (math.floor(h), math.ceil(h))})
    # Wide enough for the error of the approximate quantiles and for rounding.
    margin = 2 / ACCURACY + 2 / total
    near = [min(1.0, max(0.0, r / total + d)) for r in ranks for d in (-margin, margin)]
    bounds = values.agg(F.percentile_approx("x", near, ACCURACY)).first()[0]
    ranges = list(zip(ranks, bounds[::2], bounds[1::2]))
    x = F.col("x")
    before = values.agg(*[F.count_if(x < low) for _, low, _ in ranges]).first()
    holding = [
        F.when(x.between(low, high), F.struct(F.lit(r).alias("rank"), F.lit(n).alias("before")))
        for (r, low, high), n in zip(ranges, before)
    ]
    counts = (
        values.where(reduce(or_, (x.between(low, high) for _, low, high in ranges)))
        .groupBy("x")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("x", "n", F.inline(F.array_compact(F.array(*holding))))
    )
    up_to = F.col("before") + F.sum("n").over(Window.partitionBy("rank").orderBy("x"))
    found = counts.withColumn("up_to", up_to).where("up_to > rank").groupBy("rank").agg(F.min("x"))
    value = dict(tuple(r) for r in found.collect())
    low, high = ([value[f(h)] for h in places] for f in (math.floor, math.ceil))
    return [a + (h - math.floor(h)) * (b - a) for h, a, b in zip(places, low, high)]


def stratum_of(target: str, cuts: Sequence[float]) -> F.Column:
    """The stratum (1..4) of a row: the first is [c0, c1], later ones (c(k-1), ck]."""
    stratum = F.lit(1)
    for cut in sorted(set(cuts))[1:-1]:
        stratum = stratum + (F.col(target) > F.lit(cut)).cast("int")
    return stratum


def draw_key(id_col: str, seed: int) -> F.Column:
    """The draw order of a row: md5 of "<seed>:<id>" as lowercase hex."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def stratified_split(
    df: DataFrame, target: str, id_col: str, fraction: float = 0.2, seed: int = 1
) -> DataFrame:
    """``df`` with ``stratum`` and ``is_test``: exactly ceil(fraction * n) test rows per stratum.

    ``id_col`` must be unique. Rows without a target are left out."""
    rows = df.where(F.col(target).isNotNull()).withColumn(
        "stratum", stratum_of(target, exact_quantiles(df, target))
    )
    key = draw_key(id_col, seed)
    keyed = rows.select("stratum", key.alias("key"), F.col(id_col).alias("id")).withColumn(
        "bucket", F.substring("key", 1, 4)
    )
    # At most 65,536 rows per stratum, whatever the number of rows.
    counts = keyed.groupBy("stratum", "bucket").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("stratum")
    up_to = F.sum("n").over(whole.orderBy("bucket"))
    take = F.ceil(F.lit(fraction) * F.sum("n").over(whole))
    last_buckets = (
        counts.select("stratum", "bucket", "n", up_to.alias("up_to"), take.alias("take"))
        .where("take > up_to - n and take <= up_to")
        .collect()
    )
    if not last_buckets:
        return rows.withColumn("is_test", F.lit(False))
    cut_off = None
    for b in last_buckets:
        here = (F.col("stratum") == b["stratum"]) & (F.col("bucket") == b["bucket"])
        left = F.when(here, int(b["take"] - b["up_to"] + b["n"]))
        cut_off = left if cut_off is None else F.coalesce(cut_off, left)
    position = F.row_number().over(Window.partitionBy("stratum").orderBy("key", "id"))
    last_rows = (
        keyed.withColumn("left", cut_off)
        .where("left is not null")
        .withColumn("position", position)
        .where("position = left")
        .collect()
    )
    id_type = df.schema[id_col].dataType
    last = F.lit(None)
    for r in last_rows:
        here = F.struct(F.lit(r["key"]).alias("key"), F.lit(r["id"]).cast(id_type).alias("id"))
        last = F.when(F.col("stratum") == r["stratum"], here).otherwise(last)
    # One comparison, so that each row's key is hashed once.
    drawn = F.struct(key.alias("key"), F.col(id_col).alias("id")) <= last
    return rows.withColumn("is_test", F.coalesce(drawn, F.lit(False)))
