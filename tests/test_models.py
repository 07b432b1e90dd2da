"""Model operators against closed forms, NumPy least squares and simple baselines."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from panelstats.operators.effects import (
    fit_on_combinations,
    key_combinations,
    predict_from_effects,
    score_combinations,
    sweep_rmse,
)
from panelstats.operators.forest import ForestModel, grow_tree, in_order, tree_means
from panelstats.operators.models import fit_forest, fit_numeric_terms, fit_ols, ols_coefficients
from panelstats.plans import modelling


def _four_rows(spark):
    return spark.createDataFrame(
        [("x", "p", 1.0), ("x", "q", 3.0), ("y", "p", 5.0), ("y", "q", 7.0)], "a string, b string, y double"
    )


def test_effects_closed_form(spark):
    df = _four_rows(spark)
    effects, fitted = fit_on_combinations(key_combinations(df, ["a", "b"], "y"), ["a", "b"], [0.0, 2.0])
    got = {(r["lambda"], r["step"], r["level"]): r["effect"] for r in effects.collect()}
    assert got[(0.0, 0, None)] == 4.0
    assert (got[(0.0, 1, "x")], got[(0.0, 1, "y")]) == (-2.0, 2.0)
    assert (got[(0.0, 2, "p")], got[(0.0, 2, "q")]) == (-1.0, 1.0)
    assert (got[(2.0, 1, "x")], got[(2.0, 2, "p")]) == (-1.0, -0.5)
    rmse = {r["lambda"]: r["rmse"] for r in sweep_rmse(fitted).collect()}
    assert rmse[0.0] == pytest.approx(0.0, abs=1e-12)
    assert rmse[2.0] == pytest.approx(1.118034, rel=1e-6)


def test_effects_on_new_rows_add_zero_for_unseen_levels(spark):
    df = _four_rows(spark)
    effects, _ = fit_on_combinations(key_combinations(df, ["a", "b"], "y"), ["a", "b"], [0.0])
    new = spark.createDataFrame([("x", "p"), ("z", "q")], "a string, b string")
    got = {(r["a"], r["b"]): r["prediction"] for r in predict_from_effects(new, effects, ["a", "b"]).collect()}
    assert got == {("x", "p"): 1.0, ("z", "q"): 5.0}


def test_effects_score_rows_outside_the_fit_for_every_penalty(spark):
    df = _four_rows(spark)
    effects, _ = fit_on_combinations(key_combinations(df, ["a", "b"], "y"), ["a", "b"], [0.0, 2.0])
    new = spark.createDataFrame([("x", "p", 2.0), ("z", None, 5.0)], "a string, b string, y double")
    scored = score_combinations(key_combinations(new, ["a", "b"], "y"), effects, ["a", "b"])
    got = {(r["lambda"], r["a"]): r["_pred"] for r in scored.collect()}
    assert got == {(0.0, "x"): 1.0, (0.0, "z"): 4.0, (2.0, "x"): 2.5, (2.0, "z"): 4.0}
    rmse = {r["lambda"]: r["rmse"] for r in sweep_rmse(scored).collect()}
    assert rmse[0.0] == pytest.approx(1.0) and rmse[2.0] == pytest.approx(math.sqrt(0.625))


def _ols_data(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    g = rng.integers(0, 5, n)
    h = rng.integers(0, 3, n)
    x = rng.normal(size=n)
    y = 1 + 2 * x + 0.5 * g - 0.3 * h + rng.normal(scale=0.1, size=n)
    rows = [(int(i), float(x[i]), f"g{g[i]}", f"h{h[i]}", f"c{g[i] // 2}", float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, x double, g string, h string, c string, y double")
    return df, x, g, h, y


def test_ols_matches_numpy_and_drops_determined_category(spark):
    df, x, g, h, y = _ols_data(spark)
    model = fit_ols(df, "y", ["x"], ["c", "g", "h"])
    assert model.design.dropped == ["c"]  # c is a function of g
    X = np.column_stack([np.ones_like(x), x] + [(g == k).astype(float) for k in range(1, 5)] + [(h == k).astype(float) for k in range(1, 3)])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    pred = {r["id"]: r["prediction"] for r in model.transform(df).collect()}
    assert np.allclose([pred[i] for i in range(len(y))], X @ beta, atol=1e-8)
    assert ols_coefficients(model)["x"] == pytest.approx(beta[1], rel=1e-8)


def test_ols_names_each_dummy_with_a_chosen_baseline(spark):
    df, x, g, h, y = _ols_data(spark)
    df = df.withColumn("k", F.lit("only"))  # one level: no dummy at all
    model = fit_ols(df, "y", ["x"], ["g", "h", "k"], baselines={"h": "h1"})
    X = np.column_stack(
        [np.ones_like(x), x]
        + [(g == k).astype(float) for k in range(1, 5)]
        + [(h == k).astype(float) for k in (0, 2)]
    )
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    names = ["intercept", "x", "g=g1", "g=g2", "g=g3", "g=g4", "h=h0", "h=h2"]
    coefs = ols_coefficients(model)
    assert sorted(coefs) == sorted(names)
    for name, b in zip(names, beta):
        assert coefs[name] == pytest.approx(b, rel=1e-7, abs=1e-9)
    assert set(model.transform(df).columns) == set(df.columns) | {"prediction"}


def test_numeric_terms_spanned_by_others_have_no_coefficient(spark):
    df, x, g, h, y = _ols_data(spark)
    w = np.random.default_rng(7).normal(size=400)
    wdf = spark.createDataFrame([(i, float(v)) for i, v in enumerate(w)], "id long, w double")
    df = df.join(wdf, "id").withColumn(
        "z", 3 * F.col("x") + F.substring("g", 2, 1).cast("double")
    )
    fit = fit_numeric_terms(df, "y", ["x", "z", "w"], ["g", "h"])
    X = np.column_stack(
        [np.ones(400), x, w] + [g == k for k in range(1, 5)] + [h == k for k in (1, 2)]
    ).astype(float)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert fit.coefficients["x"] is None and fit.coefficients["z"] is None
    assert fit.coefficients["w"] == pytest.approx(beta[2], rel=1e-6)
    assert fit.rows == 400
    assert fit.rmse == pytest.approx(np.sqrt(np.mean((X @ beta - y) ** 2)), rel=1e-6)


def test_a_label_explained_by_collinear_terms_has_no_error(spark):
    df, *_ = _ols_data(spark)
    df = df.withColumn("double_x", 2 * F.col("x")).withColumn("y", 30 * F.col("x"))
    fit = fit_numeric_terms(df, "y", ["x", "double_x"], ["g"])
    assert fit.coefficients == {"x": None, "double_x": None}
    assert fit.rmse == pytest.approx(0, abs=1e-5)


def test_models_sharing_an_encoder_save_and_score_alike(spark, tmp_path):
    df, *_ = _ols_data(spark)
    first = fit_ols(df, "y", ["x"], ["g", "h"])
    second = fit_ols(df, "x", [], ["g", "h"], prediction_col="fit_x", like=first.design)
    assert second.design.encoder is first.design.encoder
    second.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    want = {r["id"]: r["fit_x"] for r in second.transform(df).collect()}
    got = {r["id"]: r["fit_x"] for r in loaded.transform(df).collect()}
    assert got.keys() == want.keys()
    assert all(got[i] == pytest.approx(want[i], rel=1e-12, abs=1e-12) for i in want)


def test_ols_gives_null_for_unseen_levels(spark):
    df, *_ = _ols_data(spark)
    model = fit_ols(df.where(F.col("g") != "g4"), "y", ["x"], ["g", "h"])
    preds = model.transform(df).where(F.col("g") == "g4").select("prediction").distinct().collect()
    assert [r["prediction"] for r in preds] == [None]


def test_forest_stays_in_range_and_beats_the_mean(spark):
    df, *_ = _ols_data(spark, n=600)
    train, test = df.where(F.col("id") % 5 != 0), df.where(F.col("id") % 5 == 0)
    model, orders = fit_forest(train, "y", ["x"], ["g", "h"], ["x", "g", "h"], num_trees=30, max_depth=6)
    scored = model.transform(test)
    lo, hi, mean = train.agg(F.min("y"), F.max("y"), F.avg("y")).first()
    stats = scored.agg(
        F.min("prediction"), F.max("prediction"),
        F.sqrt(F.avg((F.col("prediction") - F.col("y")) ** 2)),
        F.sqrt(F.avg((F.lit(mean) - F.col("y")) ** 2)),
    ).first()
    assert lo <= stats[0] and stats[1] <= hi
    assert stats[2] < stats[3]
    assert orders.count() == 5 + 3


def test_forest_grown_in_parts_averages_all_trees(spark):
    df, *_ = _ols_data(spark, n=200)

    def predict(**settings):
        model, _ = fit_forest(df, "y", ["x"], ["g"], ["x", "g"], max_depth=4, **settings)
        return {r["id"]: r["prediction"] for r in model.transform(df).collect()}

    whole = predict(num_trees=5, trees_per_fit=3, seed=4)
    first, second = predict(num_trees=3, seed=4), predict(num_trees=2, seed=5)
    assert all(whole[i] == pytest.approx((3 * first[i] + 2 * second[i]) / 5) for i in whole)


def test_larger_forests_read_the_rows_no_more_often(spark):
    df, *_ = _ols_data(spark, n=200)
    context = spark.sparkContext

    def jobs(**settings):
        group = f"forest {settings}"
        context.setJobGroup(group, group)
        fit_forest(df, "y", ["x"], ["g"], ["x", "g"], **settings)
        return len(context.statusTracker().getJobIdsForGroup(group))

    try:
        few, many = jobs(num_trees=2, max_depth=2), jobs(num_trees=60, max_depth=8)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert many == few


def test_tree_splits_where_the_error_falls_most():
    codes = np.array([[0, 1, 2, 3], [0, 1, 0, 1]], dtype=np.int32)
    means = np.array([1.0, 1.0, 5.0, 5.0])
    tree = grow_tree(codes, np.full(4, 1000), means, 2, 1, np.random.default_rng(1))
    assert [x.tolist() for x in tree[:2]] == [[0], [1]]
    assert tree_means(codes, *tree) == pytest.approx(means)


def test_rows_that_agree_in_all_predictors_are_scored_together(spark):
    model = ForestModel(inputCols=["a", "b"], outputCol="found", sizes=[1])
    tree = (np.array([1], np.int32), np.array([2], np.int32), np.array([10.0, 20.0]))
    model.trees = [(0, 0, *(x.tobytes() for x in tree))]
    rows = spark.range(0, 600, 1, 4).selectExpr("id", "id % 3 AS a", "id % 5 AS b")
    scored = model.transform(rows).select("*", F.spark_partition_id().alias("part")).collect()
    assert sorted((r["id"], r["found"][0]) for r in scored) == [
        (i, 20.0 if i % 5 > 2 else 10.0) for i in range(600)
    ]
    assert len({(r["a"], r["b"], r["part"]) for r in scored}) == 15


@pytest.mark.parametrize("levels", [5, 60_000])
def test_combinations_are_ordered_by_all_their_codes(levels):
    codes = np.random.default_rng(2).integers(0, levels, (60, 5))
    codes = np.unique(codes, axis=0).astype(np.min_scalar_type(levels))[::-1]
    assert in_order(codes).tolist() == np.lexsort(codes.T).tolist()


def test_panel_split_is_exact_and_models_run(spark, sf001):
    split = modelling.stratified_holdout_split(spark, sf001)
    per = split.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("t")).collect()
    assert 1 <= len(per) <= 4  # zero rates make several cut points coincide
    assert all(r["t"] == -(-r["n"] * 2 // 10) for r in per)
    ols = modelling.ols_predictions(spark, sf001)
    train_resid = ols.where(~F.col("is_test")).agg(F.sum(F.col("rate_log") - F.col("prediction"))).first()[0]
    assert abs(train_resid) < 1e-6
    fe = modelling.ols_fixed_effects(spark, sf001).first()
    assert fe["population_coef"] is not None and fe["gdp_per_capita_coef"] is not None
