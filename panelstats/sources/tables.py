"""Reading the panel tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The raw panel feed, as delivered: one row per record, nothing cleaned.
PANEL_CELLS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("cases", T.LongType()),
        T.StructField("population", T.LongType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("country_year", T.StringType()),
        T.StructField("hdi", T.DoubleType()),
        T.StructField("gdp_for_year", T.StringType()),
        T.StructField("gdp_per_capita", T.LongType()),
        T.StructField("generation", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("released_at", T.TimestampNTZType()),
        T.StructField("remarks", T.StringType()),
    ]
)

SUBMISSION_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def panel_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "panel_cells")


def countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "countries")


def country_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_aliases")


def submission_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "submission_lines")


def tables_version(spark: SparkSession, tables_dir: str) -> tuple:
    """A value that changes when files of the panel tables are added, replaced or removed.

    Only names, sizes and modification times are read, not the files.
    """
    names = "{panel_cells,countries,country_aliases,submission_lines}"
    files = spark.read.format("binaryFile").load(f"{tables_dir}/{names}.parquet")
    state = F.xxhash64("path", "length", "modificationTime")
    return tuple(files.agg(F.count("*"), F.bit_xor(state)).first())
