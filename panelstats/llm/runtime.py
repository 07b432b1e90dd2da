"""Running Python code on executors: shipping the package and opening shared files."""

from __future__ import annotations

import ctypes
import functools
import gc
import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstats.session import scratch_path

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, once per application.

    Functions given to ``mapInArrow`` and the like are pickled by reference, so the workers
    must be able to import the modules that define them.
    """
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="panelstats-"), "panelstats_package.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, names in os.walk(root):
            for name in sorted(names):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(root)))
    context.addPyFile(archive)
    _SHIPPED.add(context.applicationId)


def draw(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """The rows with the ``size`` smallest values of a hash ``key``, one for each value.

    Only hashes are sorted, so that whole rows never travel before they are chosen.
    """
    hashed = rows.withColumn("_hash", key)
    smallest = hashed.select("_hash").distinct().orderBy("_hash").limit(size)
    last = smallest.agg(F.max("_hash")).first()[0]
    chosen = hashed.where(F.col("_hash") <= F.lit(last).cast("long"))
    return chosen.dropDuplicates(["_hash"]).drop("_hash")


def values(column: pa.Array) -> Iterator:
    """The column's values one by one, so that long texts aren't all held twice."""
    return (value.as_py() for value in column)


def tidy(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A function for ``mapInArrow`` that gives its memory back to the system when it ends.

    Spark keeps Python workers for later tasks, and a worker would go on holding the most it ever
    needed.
    """

    @functools.wraps(function)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from function(batches)
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)

    return run


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder URI under the shared scratch space that drivers and executors can write to."""
    path = scratch_path(spark, name)
    return path if "://" in path else path.replace("file:", "", 1)


def create_file(folder: str, suffix: str):
    """Open a new, uniquely named file in ``folder``; returns (its URI, the output stream).

    A retried or speculative task gets another name, so attempts never overwrite each other;
    readers follow the manifest of the attempts that succeeded.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    filesystem, path = pafs.FileSystem.from_uri(uri)
    filesystem.create_dir(os.path.dirname(path), recursive=True)
    return uri, filesystem.open_output_stream(path, compression=None)


def open_file(uri: str):
    """Open a file written by :func:`create_file` for random access."""
    filesystem, path = pafs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)
