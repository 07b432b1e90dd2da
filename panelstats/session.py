"""Session-level helpers: the shared scratch folder, materialisation and size-checked joins.

Intermediate tables are written under the folder the cluster names in ``spark.checkpoint.dir``
(or the SparkContext checkpoint directory), never to a machine-local temporary folder. Every
write goes to a fresh, uniquely named subfolder, so nothing written earlier is ever replaced.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000
# Largest size in bytes, whatever the number of rows.
BROADCAST_MAX_BYTES = 256 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
            )
        # A single-machine session: a local folder is shared by the driver and its executors.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelstats-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for a table called ``name``."""
    return f"{checkpoint_root(spark)}/panelstats-{uuid.uuid4().hex}/{name}"


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (to ``path`` or a fresh scratch path) and read it back.

    This cuts the lineage, so a lost executor re-reads the written files instead of
    recomputing the whole plan, and later jobs reuse the result.
    """
    spark = df.sparkSession
    target = path or scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` with a lookup table, broadcasting the lookup only when it is proven small.

    The rows of ``small`` are counted first and, where they are few enough, measured in bytes
    (callers pass a materialised or cheap table). Above ``max_rows`` or ``BROADCAST_MAX_BYTES``
    the join is left to the planner (shuffle join, with AQE skew handling).
    """
    if small.count() <= max_rows and written_bytes(small) <= BROADCAST_MAX_BYTES:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on equal keys, NULL matching NULL as it does when grouping by them."""
    renamed = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    match = reduce(
        and_, (left[key].eqNullSafe(renamed[f"_right_{key}"]) for key in keys)
    )
    return left.join(renamed, match, how).drop(*(f"_right_{key}" for key in keys))


def written_bytes(df: DataFrame) -> int:
    """The size of all rows written as JSON, which is near what they take in memory."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))).cast("long"))).first()[0] or 0
