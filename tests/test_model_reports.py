"""Scored holdouts, comparisons and written tables, each recomputed from plain rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelstats.plans import cleaning, modelling, report, submissions

TREES = 12


@pytest.fixture(scope="module", autouse=True)
def small_forest():
    """The same jobs with fewer trees, which the recomputed figures don't depend on."""
    with pytest.MonkeyPatch.context() as patch:
        fit = modelling.fit_forest
        patch.setattr(
            modelling, "fit_forest", lambda *a, **k: fit(*a, **{**k, "num_trees": TREES})
        )
        patch.setattr(modelling, "_MEMO", {})
        yield


@pytest.fixture(scope="module")
def holdout(spark, sf001):
    """record_id -> (panel row, {model: predicted log rate}) from the two prediction jobs."""
    panel = {r["record_id"]: r for r in cleaning.current_panel(spark, sf001).collect()}
    ols = modelling.ols_predictions(spark, sf001).where("is_test").collect()
    forest = {r["record_id"]: r["prediction"] for r in modelling.forest_predictions(spark, sf001).collect()}
    assert forest.keys() == {r["record_id"] for r in ols}
    return {
        r["record_id"]: (panel[r["record_id"]], {"lm": r["prediction"], "rf": forest[r["record_id"]]})
        for r in ols
    }


def _rmse(holdout, model):
    errors = [
        (math.expm1(p[model]) - row["rate"]) ** 2 for row, p in holdout.values() if p[model] is not None
    ]
    return math.sqrt(sum(errors) / len(errors))


def test_forest_predictions_stay_in_range_and_beat_the_mean(spark, sf001, holdout):
    train = [
        r["rate_log"]
        for r in modelling.ols_predictions(spark, sf001).where("not is_test").collect()
    ]
    mean = sum(train) / len(train)
    pairs = [(math.log1p(row["rate"]), p["rf"]) for row, p in holdout.values()]
    assert all(min(train) <= p <= max(train) for _, p in pairs)
    assert sum((y - p) ** 2 for y, p in pairs) < 0.7 * sum((y - mean) ** 2 for y, _ in pairs)


def test_model_comparison(spark, sf001, holdout):
    got = {r["model"]: r for r in modelling.model_comparison(spark, sf001).collect()}
    assert got.keys() == {"lm", "rf"}
    for model, row in got.items():
        assert row["rows"] == len(holdout) and row["scale"] == "rate"
        assert row["rmse"] == pytest.approx(_rmse(holdout, model))


def test_scenario_comparison(spark, sf001, holdout):
    got = {(r["scenario"], r["model"]): r for r in modelling.scenario_comparison(spark, sf001).collect()}
    assert len(got) == 4
    assert got["all", "lm"]["rmse"] == pytest.approx(_rmse(holdout, "lm"))
    trimmed = modelling.trimmed_holdout_split(spark, sf001).where("is_test").count()
    assert got["trimmed", "rf"]["rows"] == trimmed < len(holdout)


def test_holdout_predictions_long(spark, sf001, holdout):
    rows = modelling.holdout_predictions_long(spark, sf001).collect()
    assert len(rows) == 2 * len(holdout)
    for r in rows:
        row, predictions = holdout[r["record_id"]]
        assert r["rate"] == row["rate"]
        assert r["predicted_rate"] == pytest.approx(math.expm1(predictions[r["model"]]), abs=1e-9)


def test_actual_vs_predicted(spark, sf001, holdout):
    sums = defaultdict(lambda: [0.0, 0])
    for row, p in holdout.values():
        for series, value in [("actual", row["rate"]), *((m, math.expm1(x)) for m, x in p.items())]:
            sums[row["year"], series][0] += value * row["population"]
            sums[row["year"], series][1] += row["population"]
    got = {(r["year"], r["series"]): r["rate"] for r in modelling.actual_vs_predicted(spark, sf001).collect()}
    assert got == pytest.approx({k: a / b for k, (a, b) in sums.items()})


def test_log_scale_scenarios_beat_the_mean(spark, sf001, holdout):
    got = {r["scenario"]: r for r in modelling.log_scale_scenarios(spark, sf001).collect()}
    logs = [math.log1p(row["rate"]) for row, _ in holdout.values()]
    mean = sum(logs) / len(logs)
    assert got["all"]["rows"] == len(holdout) > got["without_2016"]["rows"] > got["trimmed"]["rows"]
    assert 0 < got["all"]["rmse"] < math.sqrt(sum((x - mean) ** 2 for x in logs) / len(logs))


def test_holdout_sweep_marks_the_lowest_error(spark, sf001, holdout):
    rows = sorted(modelling.effects_holdout_sweep(spark, sf001).collect())
    assert [r["lambda"] for r in rows] == [i / 2 for i in range(31)]
    assert {r["rows"] for r in rows} == {len(holdout)}
    best = min(rows, key=lambda r: (r["rmse"], r["lambda"]))
    assert [r for r in rows if r["is_best"]] == [best]


def test_saved_model_scores_submissions_alike(spark, sf001, tmp_path):
    modelling.save_models(spark, sf001, str(tmp_path / "models"))
    fresh = {r["line_id"]: r["prediction"] for r in modelling.score_submissions(spark, sf001).collect()}
    kept = modelling.score_submissions(spark.newSession(), sf001, str(tmp_path / "models"))
    assert {r["line_id"]: r["prediction"] for r in kept.collect()} == pytest.approx(fresh)
    valid = {r["line_id"] for r in submissions.valid_submissions(spark, sf001).collect()}
    assert fresh.keys() == valid


def test_each_submission_is_valid_or_rejected_and_both_are_written(spark, sf001, tmp_path):
    merged, rejected = submissions.write_upsert(
        spark, sf001, str(tmp_path / "merged"), str(tmp_path / "rejected")
    )
    rejected = {r["line_id"] for r in rejected.collect()}
    assert rejected == {r["line_id"] for r in submissions.validate_submissions(spark, sf001).collect()}
    valid = {r["line_id"] for r in submissions.valid_submissions(spark, sf001).collect()}
    parsed = {r["line_id"] for r in submissions.ingest_submissions(spark, sf001).collect()}
    assert not valid & rejected and valid | rejected == parsed
    winners = {r["line_id"] for r in merged.where(F.col("origin") == "submission").collect()}
    assert winners and winners <= valid


def test_a_second_ingest_gives_the_same_table(spark, sf001):
    first = submissions.ingest_submissions(spark, sf001)
    second = submissions.ingest_submissions(spark, sf001)
    assert first.inputFiles() != second.inputFiles()
    assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0


def test_exploration_report_counts_what_it_wrote(spark, sf001):
    tables = {r["table"]: r for r in report.exploration_report(spark, sf001).collect()}
    assert tables.keys() == set(report.ANALYSES)
    years = cleaning.current_panel(spark, sf001).select("year").distinct().count()
    assert tables["rate_by_year"]["rows"] == years
    assert all(spark.read.parquet(r["path"]).count() == r["rows"] for r in tables.values())
