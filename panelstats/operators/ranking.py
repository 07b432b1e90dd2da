"""Ranks over grouped results: top and bottom N with ties, level orders and the argmin.

These run on aggregated tables (one row per country, continent, lambda...). A global ordering
window over such a table is one small task; a ``rank <= N`` filter lets Spark cut each partition
to N rows before the final window (``WindowGroupLimit``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n_ties(df: DataFrame, value: str, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose value ranks within the top ``n``; rank = 1 + number of strictly higher values.
    A negative ``n`` selects the bottom ``-n`` instead (rank by strictly lower values).
    NULL values are never ranked."""
    ascending = n < 0
    order = F.col(value).asc() if ascending else F.col(value).desc()
    w = Window.orderBy(order)
    return (
        df.where(F.col(value).isNotNull())
        .withColumn(rank_col, F.rank().over(w))
        .where(F.col(rank_col) <= abs(n))
    )


def level_order(
    df: DataFrame,
    value: str,
    tie: str,
    order_col: str = "level_order",
    ascending: bool = True,
    partition: Sequence[str] = (),
) -> DataFrame:
    """Number rows 1.. by ``value`` (ascending by default), ties broken by ``tie``."""
    v = F.col(value).asc_nulls_last() if ascending else F.col(value).desc_nulls_last()
    w = Window.partitionBy(*partition).orderBy(v, F.col(tie).asc())
    return df.withColumn(order_col, F.row_number().over(w))


def argmin(df: DataFrame, value: str, key: str) -> DataFrame:
    """One row: the key with the smallest value; on ties the smallest key."""
    best = df.where(F.col(value).isNotNull()).agg(
        F.min(F.struct(F.col(value).alias("v"), F.col(key).alias("k"))).alias("best")
    )
    return best.select(F.col("best.k").alias(key), F.col("best.v").alias(value)).where(
        F.col(key).isNotNull()
    )
