"""Influence, backtests and other targets equal plain refits with NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelstats.operators.effects import predict_from_effects
from panelstats.plans import cleaning, model_studies, modelling

CATEGORIES = ["country", "sex", "age"]


@pytest.fixture(scope="module")
def panel(spark, sf001):
    rows = modelling.holdout_split(spark, sf001)
    return rows.select(
        "record_id", "country_code", *CATEGORIES, "population", "year", "gdp_per_capita", "rate",
        "is_test", "hdi",
    ).toPandas()


def terms(panel) -> np.ndarray:
    numbers = panel[["population", "year", "gdp_per_capita"]].to_numpy(float)
    numbers = (numbers - numbers.mean(axis=0)) / numbers.std(axis=0)
    dummies = [(panel[c] == x).to_numpy(float) for c in CATEGORIES for x in sorted(panel[c].unique())]
    return np.column_stack([np.ones(len(panel)), numbers, *dummies])


def refit(x, y, train) -> np.ndarray:
    """Fitted values of all rows."""
    return x @ np.linalg.lstsq(x[train], y[train], rcond=1e-10)[0]


def known(panel, train, test) -> np.ndarray:
    return test & np.all([panel[c].isin(set(panel[c][train])) for c in CATEGORIES], axis=0)


def test_country_influence(spark, sf001, panel):
    x, y = terms(panel), np.log1p(panel["rate"].to_numpy())
    leverage = ((x @ np.linalg.pinv(x.T @ x, rcond=1e-12)) * x).sum(axis=1)
    everything = refit(x, y, np.ones(len(y), bool))
    found = {r["country_code"]: r for r in model_studies.country_influence(spark, sf001).collect()}
    assert set(found) == set(panel["country_code"])
    total = sum(r["rows"] * r["leverage"] for r in found.values())
    assert total == pytest.approx(np.linalg.matrix_rank(x), rel=1e-6)
    for code in sorted(found)[::9]:
        own = (panel["country_code"] == code).to_numpy()
        without = refit(x, y, ~own)
        row = found[code]
        assert row["leverage"] == pytest.approx(leverage[own].mean(), rel=1e-6)
        assert row["shift"] == pytest.approx(
            np.sqrt(((everything - without)[~own] ** 2).mean()), rel=1e-6
        )
        for name, fitted in (("rmse_full", everything), ("rmse_without", without)):
            assert row[name] == pytest.approx(np.sqrt(((fitted - y)[~own] ** 2).mean()))
        assert row["rmse_without"] <= row["rmse_full"]


def test_backtest_of_least_squares_and_effects(spark, sf001, panel):
    x, y, rate = terms(panel), np.log1p(panel["rate"].to_numpy()), panel["rate"].to_numpy()
    found = {(r["year"], r["model"]): r for r in model_studies.yearly_backtest(spark, sf001).collect()}
    assert {year for year, _ in found} == {t for t in panel["year"] if t >= 1995}
    for year in (1995, 2006, 2016):
        test, train = (panel["year"] == year).to_numpy(), (panel["year"] < year).to_numpy()
        scored = known(panel, train, test)
        error = np.expm1(refit(x, y, train)) - rate
        row = found[year, "lm"]
        assert (row["rows"], row["skipped"]) == (test.sum(), test.sum() - scored.sum())
        assert row["rmse"] == pytest.approx(np.sqrt((error[scored] ** 2).mean()), rel=1e-6)
    rows = modelling.holdout_split(spark, sf001)
    effects, _ = modelling._effects_fit(rows.where("year < 2006"), [0.0])
    guess = predict_from_effects(rows.where("year = 2006"), effects.drop("lambda"), modelling.EFFECT_KEYS)
    rmse = guess.agg(F.sqrt(F.avg((F.expm1("prediction") - F.col("rate")) ** 2))).first()[0]
    assert found[2006, "effects"]["rmse"] == pytest.approx(rmse)
    assert found[2006, "effects"]["skipped"] == 0


def test_backtest_without_earlier_years(spark, sf001, monkeypatch):
    late = cleaning.current_panel(spark, sf001).where("year in (2000, 2001)")
    monkeypatch.setattr(model_studies, "current_panel", lambda *_: late)
    found = model_studies.yearly_backtest(spark, sf001).collect()
    first = [r for r in found if r["year"] == 2000]
    assert len(found) == 4 and all(r["skipped"] == r["rows"] and r["rmse"] is None for r in first)


def test_targets_compared(spark, sf001, panel):
    x, rate = terms(panel), panel["rate"].to_numpy()
    train = ~panel["is_test"].to_numpy()
    scored = known(panel, train, ~train)
    found = {
        (r["transform"], r["offset"], r["inverse"]): r
        for r in model_studies.target_transform_comparison(spark, sf001).collect()
    }
    assert len(found) == 9
    cases = {
        ("identity", 0.0, "exact"): (rate, lambda p: p),
        ("sqrt", 0.0, "exact"): (np.sqrt(rate), lambda p: np.maximum(p, 0) ** 2),
        ("log", 1.0, "exp"): (np.log1p(rate), np.exp),
        ("log", 5.0, "exact"): (np.log(5 + rate), lambda p: np.exp(p) - 5),
    }
    for key, (target, back) in cases.items():
        error = back(refit(x, target, train)) - rate
        assert found[key]["rmse"] == pytest.approx(np.sqrt((error[scored] ** 2).mean()), rel=1e-6)
        apart = target - target.mean()
        assert found[key]["skewness"] == pytest.approx((apart**3).mean() / (apart**2).mean() ** 1.5)
        assert found[key]["skipped"] == (~train).sum() - scored.sum()


def test_index_fills_gaps_in_a_straight_line(spark):
    nan = float("nan")
    rows = [("A", 1990, None), ("A", 1991, 0.4), ("A", 1991, 0.6), ("A", 1993, nan), ("A", 1995, 0.9),
            ("A", 1996, None), ("B", 1990, None)]
    table = spark.createDataFrame(rows, "country_code string, year int, hdi double")
    found = {r["year"]: r["hdi_filled"] for r in model_studies.filled_index(table).collect()}
    assert found == pytest.approx({1990: 0.5, 1991: 0.5, 1993: 0.7, 1995: 0.9, 1996: 0.9})


def test_index_and_base_model_score_equal_rows(spark, sf001, panel):
    found = {r["model"]: r for r in model_studies.hdi_added_value(spark, sf001).collect()}
    assert found["base"]["skipped"] == found["with_hdi"]["skipped"]
    assert found["base"]["rows"] == panel["is_test"].sum()


def test_associations_of_constant_and_missing_columns(spark, monkeypatch):
    row = (5, 2000, 1, "7", None, 1.0, "E", "X", "male", "old", None)
    names = (*model_studies.ASSOCIATED_NUMBERS, *model_studies.ASSOCIATED_CATEGORIES)
    types = ["long", "int", "long", "string", "double", "double"] + ["string"] * 5
    schema = ", ".join(f"{n} {t}" for n, t in zip(names, types))
    for rows in ([row], [row, row], []):
        table = spark.createDataFrame(rows, schema)
        monkeypatch.setattr(model_studies, "current_panel", lambda *_, t=table: t)
        found = model_studies.predictor_associations(spark, "made up").collect()
        assert len(found) == 25 and all(r["association"] is None for r in found)
        counts = {(r["left_column"], r["right_column"]): r["rows"] for r in found}
        assert counts["population", "hdi"] == 0 and counts["continent", "country"] == len(rows)


def test_forest_sizes_share_their_trees(spark, sf001):
    found = sorted(model_studies.forest_tuning(spark, sf001, num_trees=100).collect())
    assert [r["trees"] for r in found] == [50, 100]
    split = modelling.holdout_split(spark, sf001)
    mean = split.where("not is_test").agg(F.avg("rate_log")).first()[0]
    test = split.where("is_test")
    scored = modelling.forest_model(spark, sf001, 100).transform(test)
    whole, plain = scored.agg(
        F.sqrt(F.avg((F.col("rf") - F.col("rate_log")) ** 2)),
        F.sqrt(F.avg((F.lit(mean) - F.col("rate_log")) ** 2)),
    ).first()
    assert found[-1]["log_rmse"] == pytest.approx(whole)
    assert all(r["log_rmse"] < plain and r["rows"] == test.count() for r in found)
