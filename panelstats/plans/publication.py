"""Published rates: bringing them up to date, how they moved, and how the kept models do on new data.

The published table holds one row per country and year with summed cases, population and the
pooled rate. New deliveries change it through the cells they touch, never by summing the panel
anew. Counts are whole numbers, so adding and subtracting them leaves no rounding behind.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.rates import PER, from_log_target, pooled_rate, row_rate
from ..session import join_small, materialize, scratch_path
from .cleaning import CELL_KEY, classified_cells, current_panel, with_cleaning
from .modelling import save_models
from .submissions import merge_submissions, valid_submissions

_GROUP = ["country_code", "year"]


def country_year_totals(panel: DataFrame) -> DataFrame:
    """The published table of a panel: totals and pooled rate per country and year."""
    return panel.groupBy(*_GROUP).agg(
        F.min("country").alias("country"),
        F.sum("cases").alias("cases"),
        F.sum("population").alias("population"),
        pooled_rate().alias("rate"),
    )


def changed_cells(before: DataFrame, merged: DataFrame) -> DataFrame:
    """The delivered cells of a merged panel with the numbers the panel held for them before."""
    delivered = merged.where("origin = 'submission'").select(
        *CELL_KEY, "country", "cases", "population"
    )
    delivered = materialize(delivered, "delivered_cells")
    held = before.select(
        *CELL_KEY, F.col("cases").alias("old_cases"), F.col("population").alias("old_population")
    )
    # The deliveries are few; the panel is read once and not shuffled while they fit a broadcast.
    held = join_small(held, delivered.select(*CELL_KEY), list(CELL_KEY), "inner")
    return delivered.join(held, list(CELL_KEY), "left")


def update_totals(published: DataFrame, changes: DataFrame) -> DataFrame:
    """The published table after ``changes`` (a row per touched country and year)."""
    found = published.join(
        changes.select(*_GROUP, F.col("country").alias("_country"), "more_cases", "more_population"),
        _GROUP,
        "full",
    )
    totals = {
        name: F.coalesce(F.col(name), F.lit(0)) + F.coalesce(F.col(f"more_{name}"), F.lit(0))
        for name in ("cases", "population")
    }
    return found.select(
        *_GROUP, F.coalesce("country", "_country").alias("country"),
        *[total.alias(name) for name, total in totals.items()],
    ).withColumn("rate", row_rate())


def publish(
    spark: SparkSession, tables_dir: str, folder: str, earlier: str | None = None
) -> DataFrame:
    """Merge the deliveries into the panel and bring the published rates up to date.

    Writes ``panel``, ``rates`` and ``changes`` under the new ``folder`` and returns the changes: a
    row per country and year that a delivery touches. ``earlier`` names the folder of the last
    run, whose tables are carried on; without it the current panel is the start. Running again with
    the same deliveries gives the same panel and rates, and a run that stopped half-way is simply
    repeated with another folder.
    """
    if earlier:
        before = spark.read.parquet(f"{earlier}/panel")
        published = spark.read.parquet(f"{earlier}/rates")
    else:
        before = current_panel(spark, tables_dir)
        published = materialize(country_year_totals(before), "published_rates")
    deliveries = materialize(valid_submissions(spark, tables_dir), "valid_submissions")
    merged = materialize(merge_submissions(before, deliveries), "", f"{folder}/panel")
    is_new = F.col("old_population").isNull()
    changes = changed_cells(before, merged).groupBy(*_GROUP).agg(
        F.min("country").alias("country"),
        F.count_if(is_new).alias("added"),
        F.count_if(~is_new).alias("replaced"),
        *[
            F.sum(F.col(c) - F.coalesce(f"old_{c}", F.lit(0))).alias(f"more_{c}")
            for c in ("cases", "population")
        ],
    )
    changes = materialize(changes, "country_year_changes")
    rates = materialize(update_totals(published, changes), "", f"{folder}/rates")
    old = published.select(*_GROUP, F.col("rate").alias("rate_before"))
    new = rates.select(*_GROUP, F.col("rate").alias("rate_after"))
    result = changes.join(old, _GROUP, "left").join(new, _GROUP).select(
        *_GROUP, "country", "added", "replaced", "rate_before", "rate_after"
    )
    return materialize(result, "", f"{folder}/changes")


def refresh_country_year_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country and year that the deliveries touch, with its rate before and after."""
    return publish(spark, tables_dir, scratch_path(spark, "publication"))


def vintages(records: DataFrame) -> DataFrame:
    """Per (vintage, year): the cells known at the end of year ``vintage`` and their pooled rate.

    Every record counts from the year of its release until the year in which a later one replaces
    it. So it adds to two vintages' changes, and running sums over these few changes give every
    vintage, without a copy of the panel for each.
    """
    released = F.year("released_at")
    versions = Window.partitionBy(*CELL_KEY).orderBy("released_at", "record_id")
    spans = records.select(
        *CELL_KEY, "cases", "population",
        released.alias("first"), F.lead(released).over(versions).alias("until"),
    ).where("until is null or until > first")
    counts = {"cells": F.lit(1), "cases": F.col("cases"), "population": F.col("population")}
    events = F.array(
        F.struct(F.col("first").alias("vintage"), *[v.alias(c) for c, v in counts.items()]),
        F.struct(F.col("until").alias("vintage"), *[(-v).alias(c) for c, v in counts.items()]),
    )
    changes = (
        spans.select("year", F.inline(events))
        .where("vintage is not null")
        .groupBy("year", "vintage")
        .agg(*[F.sum(c).cast("long").alias(c) for c in counts])
    )
    changes = materialize(changes, "vintage_changes")
    # A row per year of release and year of reference.
    span = changes.agg(F.min("vintage").alias("a"), F.max("vintage").alias("b"))
    grid = span.where("a is not null").select(F.explode(F.sequence("a", "b")).alias("vintage"))
    grid = grid.crossJoin(F.broadcast(changes.select("year").distinct()))
    so_far = Window.partitionBy("year").orderBy("vintage")
    return (
        grid.join(changes, ["year", "vintage"], "left")
        .select("vintage", "year", *[F.sum(c).over(so_far).alias(c) for c in counts])
        .where("cells > 0")
        .select("vintage", "year", "cells", row_rate().alias("rate"))
    )


def rate_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly rates as known at the end of each year, as revisions and backfills came in."""
    valid = classified_cells(spark, tables_dir).where("reason is null")
    return vintages(
        valid.select(
            "record_id", "country_code", "area", "year", F.col("sex_norm").alias("sex"),
            F.col("age_norm").alias("age"), "cases", "population", "released_at",
        )
    )


def monitor_models(new_rows: DataFrame, models_path: str, by: list[str]) -> DataFrame:
    """Prediction errors of the models kept under ``models_path`` on new rows, per ``by`` group.

    Errors are on the rate scale. Rows without a prediction are counted as skipped."""
    scored = new_rows
    for name in ("ols", "forest"):
        scored = PipelineModel.load(f"{models_path}/{name}").transform(scored)
    scored = materialize(scored.select(*by, "line_id", "rate", "lm", "rf"), "scored_submissions")
    error = from_log_target("prediction") - F.col("rate")
    long = scored.unpivot([*by, "rate"], ["lm", "rf"], "model", "prediction")
    return long.groupBy(*by, "model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction").isNull()).alias("skipped"),
        F.sqrt(F.avg(error**2)).alias("rmse"),
        F.avg(error).alias("bias"),
    )


def saved_model_monitoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the kept models' predictions are off, per delivery and model."""
    path = scratch_path(spark, "models")
    save_models(spark, tables_dir, path)
    new_rows = valid_submissions(spark, tables_dir, ("file_name",))
    named = new_rows.withColumnRenamed("released_at", "received_at")
    return monitor_models(named, path, ["file_name", "received_at"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

RATE_VINTAGES_SQL = with_cleaning(
    f""", valid AS (
  SELECT DISTINCT record_id, country_code, area, year, sex_norm, age_norm, cases, population,
         released_at, CAST(date_part('year', released_at) AS INTEGER) AS released
  FROM classified WHERE reason IS NULL),
all_vintages AS (
  SELECT CAST(unnest(range(min(released), max(released) + 1)) AS INTEGER) AS vintage FROM valid),
known AS (
  SELECT *, row_number() OVER (
    PARTITION BY vintage, country_code, area, year, sex_norm, age_norm
    ORDER BY released_at DESC, record_id DESC) AS place
  FROM valid JOIN all_vintages ON released <= vintage)
SELECT vintage, year, count(*) AS cells,
       CAST(sum(cases) AS DOUBLE) * {PER} / CAST(sum(population) AS DOUBLE) AS rate
FROM known WHERE place = 1 GROUP BY vintage, year"""
)
