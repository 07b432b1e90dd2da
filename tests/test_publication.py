"""Bringing published rates up to date and watching the kept models."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelstats.plans import cleaning, modelling, publication, submissions
from panelstats.session import scratch_path


def test_refresh_changes_what_deliveries_touch_and_nothing_else(spark, sf001):
    first, second = (scratch_path(spark, name) for name in ("first", "second"))
    changes = {
        (r["country_code"], r["year"]): r for r in publication.publish(spark, sf001, first).collect()
    }
    group = ["country_code", "year"]
    before = publication.country_year_totals(cleaning.current_panel(spark, sf001))
    after = publication.country_year_totals(submissions.upsert_submissions(spark, sf001))
    old = {(r["country_code"], r["year"]): r for r in before.collect()}
    new = {(r["country_code"], r["year"]): r for r in after.collect()}
    published = spark.read.parquet(f"{first}/rates")
    assert {(r["country_code"], r["year"]): r for r in published.collect()} == new
    assert {k for k in new if old.get(k) != new[k]} <= set(changes)
    for key, row in changes.items():
        assert row["rate_before"] == (old[key]["rate"] if key in old else None)
        assert row["rate_after"] == new[key]["rate"]
    merged = spark.read.parquet(f"{first}/panel")
    rows_added = merged.count() - cleaning.current_panel(spark, sf001).count()
    assert sum(r["added"] for r in changes.values()) == rows_added
    touched = merged.where("origin = 'submission'").groupBy(*group).count().collect()
    assert {(r[0], r[1]): r[2] for r in touched} == {
        k: r["added"] + r["replaced"] for k, r in changes.items()
    }
    # The same deliveries again change nothing.
    again = publication.publish(spark, sf001, second, earlier=first).collect()
    assert all(r["added"] == 0 and r["rate_before"] == r["rate_after"] for r in again)
    for name in ("panel", "rates"):
        tables = [spark.read.parquet(f"{folder}/{name}") for folder in (first, second)]
        rows = [Counter(map(tuple, t.select(*sorted(t.columns)).collect())) for t in tables]
        assert rows[0] == rows[1]


def test_monitoring_with_kept_models(spark, sf001):
    path = scratch_path(spark, "kept")
    modelling.save_models(spark, sf001, path, num_trees=50)
    new = submissions.valid_submissions(spark, sf001, ("file_name",))
    new = new.withColumnRenamed("released_at", "received_at").cache()
    found = publication.monitor_models(new, path, ["file_name", "received_at"]).collect()
    per_delivery = {(r[0], r[1]): r[2] for r in new.groupBy("file_name", "received_at").count().collect()}
    assert len(found) == 2 * len(per_delivery)
    for r in found:
        assert r["rows"] == per_delivery[r["file_name"], r["received_at"]]
        assert r["bias"] is None or abs(r["bias"]) <= r["rmse"] * (1 + 1e-9)
    scored = modelling.score_submissions(spark, sf001).join(new.select("line_id", "rate"), "line_id")
    error = F.col("predicted_rate") - F.col("rate")
    whole = scored.agg(F.count("prediction"), F.sum(error)).first()
    lm = [r for r in found if r["model"] == "lm" and r["bias"] is not None]
    assert sum(r["rows"] - r["skipped"] for r in lm) == whole[0]
    assert sum((r["rows"] - r["skipped"]) * r["bias"] for r in lm) == pytest.approx(whole[1])
