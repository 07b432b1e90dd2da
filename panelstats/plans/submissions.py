"""Delivered CSV files, stored one row per line: parse, quarantine, validate and merge.

A delivery is one (file_name, received_at); a file sent twice is two deliveries and both are
parsed. Parsing is a per-line transformation (see :mod:`..sources.csv_lines`), so ingest never
shuffles. Parsed rows then go through the same panel rules and normalisation as the panel feed,
and valid ones replace or add cells of the current panel, the newest delivery winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rates import row_rate
from ..operators.latest import latest_per_key
from ..operators.resolve import resolve_column
from ..operators.validate import with_rule_check
from ..session import join_small, materialize, scratch_path
from ..sources import tables
from ..sources.csv_lines import malformed_lines, parse_lines, parsed_rows
from .cleaning import CURRENT_PANEL_COLUMNS, current_panel

_CELL = ["country_code", "area", "year", "sex", "age"]


def parsed_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per well-formed data line of each delivery."""
    return parsed_rows(parse_lines(tables.submission_lines(spark, tables_dir)))


def ingest_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed deliveries, written as a table beside the quarantined lines.

    Every run writes to a new folder, so one that stopped half-way is simply run again."""
    folder = scratch_path(spark, "ingest")
    return write_ingest(spark, tables_dir, f"{folder}/rows", f"{folder}/quarantine")[0]


def quarantine_submission_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The malformed data lines, each with the reason it could not be parsed."""
    return malformed_lines(parse_lines(tables.submission_lines(spark, tables_dir)))


def write_ingest(spark: SparkSession, tables_dir: str, rows_path: str, quarantine_path: str):
    """Write parsed rows and quarantined lines as two tables; returns both DataFrames."""
    parsed = materialize(parse_lines(tables.submission_lines(spark, tables_dir)), "parsed_lines")
    return (
        materialize(parsed_rows(parsed), "", rows_path),
        materialize(malformed_lines(parsed), "", quarantine_path),
    )


def checked_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows with country resolution, normalised sex and age, and the first broken rule.

    The parsed rows are written first: the lines are parsed once, although the country names are
    resolved and joined back."""
    rows = materialize(parsed_submissions(spark, tables_dir), "parsed_submissions")
    resolved = resolve_column(
        rows, tables.countries(spark, tables_dir), tables.country_aliases(spark, tables_dir)
    )
    return with_rule_check(resolved)


def validate_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed submission rows that break a panel rule, with the first rule each breaks."""
    return _rejected(checked_submissions(spark, tables_dir))


def _rejected(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "reason"
    )


def valid_submissions(
    spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Valid submissions normalised like the current panel, with line_id and received_at.

    ``extra`` names further columns of the parsed rows to keep, such as ``file_name``."""
    return _valid(checked_submissions(spark, tables_dir), extra)


def _valid(checked: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(
        F.lit(None).cast("bigint").alias("record_id"),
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
        F.col("received_at").alias("released_at"),
        "line_id",
        *extra,
    )


def merge_submissions(panel: DataFrame, submissions: DataFrame) -> DataFrame:
    """Merge valid submissions into a panel by cell: submissions replace or add cells.

    Only the submitted cells are ranked (latest received_at, then larger line_id); the panel
    keeps its other cells through an anti join on the submitted cell keys, so the large panel
    is never re-sorted. A panel that already holds merged submissions (it has an ``origin``)
    may be merged again: its submitted cells are ranked with the new ones, so an old delivery
    that comes late or twice never replaces a newer one.
    """
    if "origin" in panel.columns:
        earlier = panel.where("origin = 'submission'").select(*submissions.columns)
        submissions = submissions.unionByName(earlier)
        panel = panel.where("origin = 'panel'")
    latest = latest_per_key(submissions, _CELL, ["released_at", "line_id"])
    winners = materialize(latest, "submitted_cells").withColumn("origin", F.lit("submission"))
    touched = winners.select(*_CELL).distinct()
    kept = join_small(panel, touched, _CELL, "left_anti")
    kept = kept.withColumn("line_id", F.lit(None).cast("bigint")).withColumn(
        "origin", F.lit("panel")
    )
    columns = [*CURRENT_PANEL_COLUMNS, "line_id", "origin"]
    return kept.select(*columns).unionByName(winners.select(*columns))


def merged_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current panel with valid submissions merged in, newest delivery winning.

    The valid submissions (a small fraction of the panel) are written once, so sizing the
    touched-cell lookup does not re-run the parse and the name resolution."""
    subs = materialize(valid_submissions(spark, tables_dir), "valid_submissions")
    return merge_submissions(current_panel(spark, tables_dir), subs)


def upsert_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged panel, written as a table beside the rejected submissions.

    Every run writes to a new folder, so one that stopped half-way is simply run again."""
    folder = scratch_path(spark, "upsert")
    return write_upsert(spark, tables_dir, f"{folder}/merged", f"{folder}/rejected")[0]


def write_upsert(spark: SparkSession, tables_dir: str, merged_path: str, rejected_path: str):
    """Write the merged panel and the rejected submissions (with reasons)."""
    checked = materialize(checked_submissions(spark, tables_dir), "checked_submissions")
    merged = merge_submissions(current_panel(spark, tables_dir), _valid(checked))
    return (
        materialize(merged, "", merged_path),
        materialize(_rejected(checked), "", rejected_path),
    )
