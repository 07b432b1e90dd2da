"""Cases that once gave wrong or missing results. All file contents here are made up."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from panelstats.functions.stats import t_quantile
from panelstats.operators import effects, models
from panelstats.plans import cleaning
from panelstats.session import scratch_path
from panelstats.sources import files, tables
from panelstats.streaming import panel as panel_stream
from panelstats.streaming import submissions as submission_stream

HEADER = "country,area,year,sex,age,cases,population,rate,cy,hdi,gdp,gpc,generation\n"


def test_csv_reader_reads_doubled_quotes_and_stops_at_bad_numbers(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text(HEADER + '"say ""hi"", x",A-1,2001,male,5-14 years,NA,100,,cy,NA,"1,000",10,g\n')
    row = files.read_panel_csv(spark, str(good)).first()
    assert (row["country"], row["area"], row["cases"]) == ('say "hi", x', "A-1", None)
    bad = tmp_path / "bad.csv"
    bad.write_text(HEADER + "X,A-1,2001,male,5-14 years,12x,100,,cy,NA,1,10,g\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        files.read_panel_csv(spark, str(bad)).collect()


def test_streams_take_files_with_old_timestamps(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    countries, aliases = tables.countries(spark, folder), tables.country_aliases(spark, folder)
    feeds = {"cells": tables.panel_cells(spark, folder), "lines": tables.submission_lines(spark, folder)}
    for name, feed in feeds.items():
        inbox = tmp_path / name
        for i, part in enumerate(feed.randomSplit([1.0, 1.0], 3)):
            part.coalesce(1).write.mode("append").parquet(str(inbox))
            if i:
                newest = max(inbox.glob("*.parquet"), key=lambda x: x.stat().st_mtime_ns)
                old = time.time() - 30 * 86400
                os.utime(newest, (old, old))
            out, state = str(tmp_path / f"{name}-out"), str(tmp_path / f"{name}-state")
            if name == "cells":
                panel_stream.start_incremental_current_panel(
                    spark, str(inbox), countries, aliases, out, state, 5
                ).awaitTermination()
            else:
                for query in submission_stream.start_incremental_ingest(spark, str(inbox), out, state, 5):
                    query.awaitTermination()
    streamed = panel_stream.current_table(spark, str(tmp_path / "cells-out"))
    assert streamed.count() == cleaning.current_panel(spark, folder).count()
    from panelstats.plans import submissions

    rows = submission_stream.ingested_rows(spark, str(tmp_path / "lines-out"))
    assert rows.count() == submissions.ingest_submissions(spark, folder).count()


def test_missing_numbers_give_no_prediction(spark):
    rows = [(float(2 * i), i, "a" if i % 2 else "b") for i in range(12)] + [(5.0, None, "a")]
    table = spark.createDataFrame(rows, "y double, x int, c string")
    forest, _ = models.fit_forest(table, "y", ["x"], ["c"], ["x", "c"], num_trees=3)
    for model in (models.fit_ols(table, "y", ["x"], ["c"]), forest):
        found = {r["x"]: r["prediction"] for r in model.transform(table).collect()}
        assert found[None] is None and found[6] is not None
    ols = models.fit_ols(table, "y", ["x"], ["c"]).transform(table).where("x = 6").first()
    assert ols["prediction"] == pytest.approx(12)


def test_t_quantiles_match_published_tables(spark):
    published = {1: 12.7062, 2: 4.30265, 3: 3.18245, 4: 2.77645, 5: 2.57058, 12: 2.17881,
                 30: 2.04227, 60: 2.00030}
    table = spark.createDataFrame([(n,) for n in [0, *published]], "n int")
    found = {r["n"]: r["t"] for r in table.withColumn("t", t_quantile("n")).collect()}
    assert found.pop(0) is None
    assert found == pytest.approx(published, rel=3e-6)


def test_gdp_text_may_hold_no_break_spaces(spark):
    table = spark.createDataFrame([("1 234 567",)], "gdp_for_year string")
    assert table.select(cleaning.parse_gdp()).first()[0] == 1234567


def test_effects_keep_rows_without_a_key(spark):
    left = spark.createDataFrame([(1, None), (2, "a")], "n int, k string")
    right = spark.createDataFrame([(None, 5.0), ("a", 7.0)], "k string, e double")
    joined = effects.join_null_safe(left, right, ["k"]).select("n", "e").collect()
    assert {tuple(r) for r in joined} == {(1, 5.0), (2, 7.0)}


def test_changed_feed_is_read_again(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = scratch_path(spark, "feed").removeprefix("file:")
    os.makedirs(folder)
    for name in ("countries", "country_aliases", "submission_lines"):
        shutil.copy(f"{source}/{name}.parquet", folder)
    cells = tables.panel_cells(spark, source)
    cells.where(F.col("year") < 2000).write.parquet(f"{folder}/panel_cells.parquet")
    before = cleaning.current_panel(spark, folder).count()
    cells.where(F.col("year") >= 2000).write.mode("append").parquet(f"{folder}/panel_cells.parquet")
    assert cleaning.current_panel(spark, folder).count() > before
