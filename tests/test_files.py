"""CSV scan and result sink: exact round trips of the current panel and of a result table."""

from __future__ import annotations

from panelstats.plans import cleaning, exploration
from panelstats.sources import files


def test_csv_scan_round_trips_the_panel(spark, sf001):
    scanned = files.csv_scan(spark, sf001)
    panel = cleaning.current_panel(spark, sf001)
    assert [f.dataType for f in scanned.schema] == [f.dataType for f in panel.schema]
    assert scanned.exceptAll(panel).count() == 0 and panel.exceptAll(scanned).count() == 0


def test_result_sink_round_trips(spark, sf001):
    written = files.result_sink(spark, sf001)
    original = exploration.country_year_rates(spark, sf001)
    assert written.exceptAll(original).count() == 0 and original.exceptAll(written).count() == 0


def test_positional_schema_renames_columns(spark, tmp_path):
    # Made-up delivered file whose header names differ from ours.
    path = tmp_path / "upload.csv"
    path.write_text(
        "land,region,yr,s,a,n,pop,r,cy,h,g,gp,gen\n"
        'Aland,AAA-0000001,2001,male,5-14 years,NA,100,,Aland2001,NA,"1,000",10,Wave\n'
    )
    row = files.read_panel_csv(spark, str(path)).first()
    assert row["country"] == "Aland" and row["year"] == 2001
    assert row["cases"] is None and row["hdi"] is None and row["gdp_for_year"] == "1,000"
