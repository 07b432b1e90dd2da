"""Run every exploratory analysis over the current panel and write each result to a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path
from . import exploration

# The exploratory analyses written by the report, in the order they are run.
ANALYSES = (
    "table_profile",
    "distinct_counts",
    "recode_age_bands",
    "category_levels",
    "null_fractions",
    "rows_per_year",
    "least_observed_countries",
    "country_summary",
    "top_countries_by_rate",
    "country_rates",
    "country_year_rates",
    "rate_by_year",
    "rate_by_sex",
    "rate_by_age",
    "rate_by_year_and_sex",
    "rate_by_continent",
    "mean_cases_by_continent",
    "country_rate_order",
    "country_mean_rate",
    "approx_rate_quartiles",
    "rate_distribution",
    "continent_rate_spread",
    "continent_rate_outliers",
    "year_rate_spread",
    "year_rate_outliers",
    "age_rate_spread",
    "age_rate_outliers",
    "cases_vs_gdp",
    "population_vs_rate",
    "population_rate_trend",
    "gdp_vs_rate",
    "gdp_rate_trend",
)


def write_exploration_report(
    spark: SparkSession, tables_dir: str, out_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Write each analysis to ``<out_dir>/<name>`` (Parquet or CSV with a header).

    Returns a manifest with one row per table: name, path and row count."""
    manifest = []
    for name in ANALYSES:
        df = getattr(exploration, name)(spark, tables_dir)
        path = f"{out_dir.rstrip('/')}/{name}"
        # Adaptive execution sizes the files; a last step in one task would not scale.
        writer = df.write.mode("errorifexists")
        if fmt == "csv":
            writer.option("header", True).csv(path)
            rows = spark.read.option("header", True).csv(path).count()
        else:
            writer.parquet(path)
            rows = spark.read.parquet(path).count()
        manifest.append((name, path, rows))
    return spark.createDataFrame(manifest, "table string, path string, rows bigint")


def exploration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report written to a new folder under the session's shared scratch folder."""
    return write_exploration_report(spark, tables_dir, scratch_path(spark, "exploration_report"))
