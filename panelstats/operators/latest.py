"""Latest version per key: the row with the greatest ordering columns wins.

Implemented as one hash shuffle on the key followed by a sort within each key group. Key groups
are cells (a handful of revisions each), so no group is large even when one country holds a big
share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task sorts; few enough to stay in memory.
ROWS_PER_TASK = 250_000


def bring_together(df: DataFrame, key: Sequence[str], rows: int) -> DataFrame:
    """Shuffle ``df``, which has up to ``rows`` rows, by ``key``, in more partitions if it is large.

    Ranking what comes out of it needs no other shuffle and no sort before this one."""
    parts = -(-rows // ROWS_PER_TASK)
    # Without a number, partitions are merged until there is about one per core.
    if parts > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(parts, *key)
    return df.repartition(*key)


def rank_versions(
    df: DataFrame, key: Sequence[str], order_desc: Sequence[str], id_col: str
) -> DataFrame:
    """Add ``version_rank`` (1 = winner) and ``winner_id`` (the winning row's ``id_col``)."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order_desc])
    return df.withColumn("version_rank", F.row_number().over(w)).withColumn(
        "winner_id", F.first(id_col).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_desc: Sequence[str]
) -> DataFrame:
    """One row per key: the greatest by ``order_desc`` (compared left to right)."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order_desc])
    return df.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")
