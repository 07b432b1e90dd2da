"""Reading headed panel CSV files and writing result tables.

``read_panel_csv`` reads CSV files whose header names may differ: columns are renamed by
position to the panel schema, types come from that explicit schema (never inferred), and
``NA`` or empty numeric fields are NULL. ``write_table`` persists any result as Parquet or as
headed CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import scratch_path
from .csv_lines import SUBMISSION_FIELDS

# The positional columns of a headed panel CSV file, as delivered.
PANEL_CSV_SCHEMA = T.StructType(list(SUBMISSION_FIELDS.fields))


def read_panel_csv(
    spark: SparkSession, path: str, schema: T.StructType = PANEL_CSV_SCHEMA
) -> DataFrame:
    """Read headed CSV files, renaming and typing columns by position.

    Quotes inside quoted fields are doubled. A value that doesn't fit its column stops the job:
    deliveries that may hold such lines go through the line parser, which reports them.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("nullValue", "NA")
        .option("emptyValue", "")
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new ``path`` as Parquet or headed CSV and read it back."""
    spark = df.sparkSession
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).option("nullValue", "NA").option("escape", '"').csv(path)
        return read_panel_csv(spark, path, df.schema)
    writer.parquet(path)
    return spark.read.parquet(path)


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current panel written as a headed CSV file and scanned back with the panel schema."""
    from ..plans.cleaning import current_panel

    panel = current_panel(spark, tables_dir)
    path = scratch_path(spark, "panel_csv")
    panel.write.option("header", True).option("nullValue", "NA").option("escape", '"').csv(path)
    return read_panel_csv(spark, path, panel.schema)


def result_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pooled rate per country and year written as a Parquet table and read back."""
    from ..plans.exploration import country_year_rates

    return write_table(country_year_rates(spark, tables_dir), scratch_path(spark, "result"))
