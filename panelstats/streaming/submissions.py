"""Parse deliveries continuously as their files arrive, resumable after a stop.

Deliveries land as files of stored lines (one file per delivery, so a delivery arrives whole).
Parsing is per line and stateless, so two plain streaming queries suffice: one writes the
parsed rows, the other the quarantined lines. Both use the file sink, whose commit log makes
every delivery land exactly once, in whatever order deliveries arrive, across stops and
restarts of the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import ANY_FILE_AGE
from ..sources.csv_lines import malformed_lines, parse_lines, parsed_rows
from ..sources.tables import SUBMISSION_LINES_SCHEMA


def start_incremental_ingest(
    spark: SparkSession,
    input_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the two streaming queries; returns (rows_query, quarantine_query)."""

    def source() -> DataFrame:
        return parse_lines(
            spark.readStream.schema(SUBMISSION_LINES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", ANY_FILE_AGE)
            .parquet(input_dir)
        )

    queries = []
    for name, project in (("rows", parsed_rows), ("quarantine", malformed_lines)):
        writer = (
            project(source())
            .writeStream.format("parquet")
            .option("path", f"{out_dir}/{name}")
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return tuple(queries)


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rows")


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine")
