"""Keep the current panel up to date while release files stream in.

Raw panel rows arrive as files in a folder (one or more per release). Each micro-batch is
checked against the panel rules exactly as in the batch cleaning job; invalid rows go to a
quarantine table and, per cell, the batch's latest valid version is appended to a change log.
The current panel is the latest version per cell over the change log.

Why a change log: a newer release of a cell always wins (later ``released_at``, then larger
``record_id``), so the current panel is a maximum over everything ever accepted. Appending
per-batch winners and taking the maximum when reading is therefore exact whatever the batch
boundaries, and idempotent: a batch replayed after a failure only appends rows that cannot
change a maximum. No stored file is ever rewritten, and progress lives in the stream's
checkpoint, so a stopped job resumes where it left off. ``compact`` writes the merged table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import ANY_FILE_AGE
from ..operators.latest import bring_together, latest_per_key
from ..operators.resolve import resolve_column
from ..operators.validate import with_rule_check
from ..plans.cleaning import CURRENT_PANEL_COLUMNS
from ..functions.rates import row_rate
from ..sources.tables import PANEL_CELLS_SCHEMA

_CELL = ["country_code", "area", "year", "sex", "age"]


def _normalised(valid: DataFrame) -> DataFrame:
    return valid.select(
        "record_id",
        "country_code",
        F.col("country_name").alias("country"),
        "continent",
        "area",
        "year",
        F.col("sex_norm").alias("sex"),
        F.col("age_norm").alias("age"),
        "cases",
        "population",
        row_rate().alias("rate"),
        "hdi",
        "gdp_for_year",
        "gdp_per_capita",
        "generation",
        "released_at",
    )


def process_release_batch(
    batch: DataFrame, countries: DataFrame, aliases: DataFrame, out_dir: str, batch_id: int
) -> None:
    """Validate one batch of raw rows; append quarantined rows and per-cell winners."""
    checked = with_rule_check(resolve_column(batch, countries, aliases)).persist()
    try:
        checked.where(F.col("reason").isNotNull()).select("record_id", "reason").withColumn(
            "batch_id", F.lit(batch_id)
        ).write.mode("append").parquet(f"{out_dir}/quarantine")
        valid = _normalised(checked.where(F.col("reason").isNull()))
        together = bring_together(valid, _CELL, checked.count())
        winners = latest_per_key(together, _CELL, ["released_at", "record_id"])
        winners.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(
            f"{out_dir}/changes"
        )
    finally:
        checked.unpersist()


def start_incremental_current_panel(
    spark: SparkSession,
    input_dir: str,
    countries: DataFrame,
    aliases: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start the streaming job over release files landing in ``input_dir``.

    With ``available_now`` it processes what is there and stops; call again with the same
    ``checkpoint_dir`` to resume with files that arrived since."""
    source = (
        spark.readStream.schema(PANEL_CELLS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", ANY_FILE_AGE)
        .parquet(input_dir)
    )
    writer = source.writeStream.foreachBatch(
        lambda df, batch_id: process_release_batch(df, countries, aliases, out_dir, batch_id)
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current panel: the latest version per cell over the change log."""
    changes = spark.read.parquet(f"{out_dir}/changes")
    together = bring_together(changes, _CELL, changes.count())
    latest = latest_per_key(together, _CELL, ["released_at", "record_id"])
    return latest.select(*CURRENT_PANEL_COLUMNS)


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined records, one row per record_id (replays collapse)."""
    return spark.read.parquet(f"{out_dir}/quarantine").select("record_id", "reason").distinct()


def compact(spark: SparkSession, out_dir: str, path: str) -> DataFrame:
    """Write the merged current panel as a table at ``path``."""
    current_table(spark, out_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
