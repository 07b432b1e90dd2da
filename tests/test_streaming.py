"""The streaming jobs reach the batch results across a stop and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from panelstats.plans import cleaning, submissions
from panelstats.session import scratch_path
from panelstats.sources import tables
from panelstats.streaming import panel as panel_stream
from panelstats.streaming import submissions as submission_stream


def _two_waves(df, time_col, inbox, group, run, late_first=False):
    cut = df.agg(F.percentile_approx(time_col, 0.5)).first()[0]
    waves = [df.where(F.col(time_col) < cut), df.where(F.col(time_col) >= cut)]
    for wave in reversed(waves) if late_first else waves:
        wave.repartition(3, *group).write.mode("append").parquet(inbox)
        for q in run():
            q.awaitTermination()


def test_incremental_panel_equals_batch(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    work = scratch_path(spark, "stream_test")
    countries, aliases = tables.countries(spark, folder), tables.country_aliases(spark, folder)

    def run():
        return [panel_stream.start_incremental_current_panel(
            spark, f"{work}/in", countries, aliases, f"{work}/out", f"{work}/ckpt", 1)]

    _two_waves(tables.panel_cells(spark, folder), "released_at", f"{work}/in", ["source"], run)
    streamed = panel_stream.current_table(spark, f"{work}/out")
    batch = cleaning.current_panel(spark, folder)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    quarantined = panel_stream.quarantine_table(spark, f"{work}/out")
    assert quarantined.exceptAll(cleaning.validate_cells(spark, folder)).count() == 0


def test_incremental_ingest_equals_batch_out_of_order(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    work = scratch_path(spark, "stream_test")

    def run():
        return submission_stream.start_incremental_ingest(spark, f"{work}/in", f"{work}/out", f"{work}/ckpt", 1)

    lines = tables.submission_lines(spark, folder)
    _two_waves(lines, "received_at", f"{work}/in", ["file_name", "received_at"], run, late_first=True)
    streamed = submission_stream.ingested_rows(spark, f"{work}/out")
    batch = submissions.ingest_submissions(spark, folder)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
    bad = submission_stream.quarantined_lines(spark, f"{work}/out")
    assert bad.exceptAll(submissions.quarantine_submission_lines(spark, folder)).count() == 0
