"""What the panel jobs shuffle and write stays in proportion to what they need."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from panelstats.operators import latest
from panelstats.operators.split import exact_quantiles
from panelstats.plans import cleaning, exploration, modelling
from panelstats.session import checkpoint_root

# Made up for these tests.
CELLS = [
    (1, "Aland", "A-1", 2001, "male", "5-14 years", 1, 100, "2002-01-01 00:00:00"),
    (2, "aland ", "A-1", 2001, "Male", "5-14 years", 2, 100, "2003-01-01 00:00:00"),
    (3, "Aland", "A-1", 2001, "none", "5-14 years", 1, 100, "2002-01-01 00:00:00"),
    (4, "Nowhere", "A-1", 2001, "male", "5-14 years", 1, 100, "2002-01-01 00:00:00"),
]


def _write_tables(spark, folder: str) -> None:
    names = "record_id long, country string, area string, year int, sex string, age string, " \
        "cases long, population long, released string"
    cells = spark.createDataFrame(CELLS, names).select(
        "*", F.lit(None).cast("double").alias("hdi"), F.lit("1,000").alias("gdp_for_year"),
        F.lit(10).cast("long").alias("gdp_per_capita"), F.lit("g").alias("generation"),
        F.lit("file").alias("source"), F.col("released").cast("timestamp_ntz").alias("released_at"),
    )
    cells.drop("released").write.parquet(f"{folder}/panel_cells.parquet")
    countries = spark.createDataFrame(
        [("ALA", "Aland", "North")], "country_code string, country_name string, continent string"
    )
    countries.write.parquet(f"{folder}/countries.parquet")
    aliases = spark.createDataFrame([("Al", "ALA")], "alias string, country_code string")
    aliases.write.parquet(f"{folder}/country_aliases.parquet")


def test_quarantine_and_current_panel_rank_no_more_than_they_need(spark, tmp_path):
    _write_tables(spark, str(tmp_path))
    written = f"{checkpoint_root(spark).removeprefix('file:')}/*/classified_cells"
    before = len(glob.glob(written))
    found = {tuple(r) for r in cleaning.validate_cells(spark, str(tmp_path)).collect()}
    assert found == {(3, "bad_sex"), (4, "unknown_country")}
    current = cleaning.current_panel(spark, str(tmp_path)).collect()
    assert [(r["record_id"], r["country"], r["continent"], r["rate"]) for r in current] == [
        (2, "Aland", "North", 2000.0)
    ]
    assert len(glob.glob(written)) == before


def test_larger_tables_are_ranked_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(latest, "ROWS_PER_TASK", 10)
    rows = spark.range(1000)
    assert latest.bring_together(rows, ["id"], 1000).rdd.getNumPartitions() == 100


def test_both_halves_of_a_split_have_a_folder(spark):
    panel = spark.createDataFrame([], "record_id long, rate double")
    split = modelling.split_rows(panel)
    assert {os.path.basename(os.path.dirname(f)) for f in split.inputFiles()} == {
        "is_test=false", "is_test=true"
    }


def test_distinct_values_are_counted_in_small_rows(spark, tmp_path):
    _write_tables(spark, str(tmp_path))
    found = exploration.distinct_counts(spark, str(tmp_path))
    counts = dict(tuple(r) for r in found.collect())
    assert (counts["record_id"], counts["country"], counts["hdi"], counts["released_at"]) == (4, 3, 1, 2)
    assert "Expand [" not in found._jdf.queryExecution().optimizedPlan().toString().split("Aggregate", 2)[-1]


def test_partitions_of_a_ranking_follow_its_rows_whatever_the_session_shuffles_in(spark, monkeypatch):
    monkeypatch.setattr(latest, "ROWS_PER_TASK", 10)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 300)
    try:
        assert latest.bring_together(spark.range(1000), ["id"], 1000).rdd.getNumPartitions() == 100
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_trimming_looks_up_the_top_country_once(spark):
    panel = spark.createDataFrame(
        [("A", 2000, 1, 100), ("B", 2000, 9, 100), ("A", 2016, 1, 100)],
        "country string, year int, cases long, population long",
    )
    trimmed = modelling.trimmed_panel(panel)
    assert [tuple(r) for r in trimmed.collect()] == [("A", 2000, 1, 100)]
    assert "Join" not in trimmed._jdf.queryExecution().toString()


def test_quantiles_count_only_the_values_around_them(spark):
    written = f"{checkpoint_root(spark).removeprefix('file:')}/*/*"
    before = len(glob.glob(written))
    values = spark.range(10001).select((F.col("id") * 0.5).alias("x"))
    assert exact_quantiles(values, "x") == [0.0, 1250.0, 2500.0, 3750.0, 5000.0]
    assert len(glob.glob(written)) == before
