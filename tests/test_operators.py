"""Hand-sized cases for the operators: ties, NULLs, zero denominators and edge shapes."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelstats.functions.rates import from_log_target, log_target, pooled_rate, row_rate
from panelstats.functions.stats import t_quantile, t_quantile_value
from panelstats.functions.text import normalize_name_text
from panelstats.operators.aggregate import two_level
from panelstats.operators.ranking import argmin, level_order, top_n_ties
from panelstats.operators.resolve import country_lookup
from panelstats.operators.split import QUARTILES, exact_quantiles, stratified_split
from panelstats.operators.validate import age_band, band_order


def test_pooled_rate_is_not_the_mean_of_row_rates(spark):
    df = spark.createDataFrame([(1, 1000), (10, 100000)], "cases long, population long")
    row = df.agg(pooled_rate().alias("p"), F.avg(row_rate()).alias("m")).first()
    assert row["p"] == pytest.approx(10.891089, rel=1e-6)
    assert row["m"] == pytest.approx(55.0)


def test_zero_population_gives_null_not_error(spark):
    df = spark.createDataFrame([(0, 0)], "cases long, population long")
    row = df.agg(pooled_rate().alias("p")).first()
    assert row["p"] is None
    assert df.select(row_rate().alias("r")).first()["r"] is None


def test_two_level_sums_a_mean_per_period(spark):
    df = spark.createDataFrame(
        [("a", 1, 1, 100), ("a", 1, 3, 300), ("a", 2, 2, 100)],
        "country string, year int, cases long, population long",
    )
    row = two_level(df, ["country"], "year").first()
    assert row["sum_mean_population"] == pytest.approx(300.0)
    assert row["mean_period_rate"] == pytest.approx(1500.0)
    assert row["periods"] == 2


def test_top_and_bottom_keep_ties(spark):
    df = spark.createDataFrame([("a", 9.0), ("b", 7.0), ("c", 7.0), ("d", 3.0), ("e", None)], "k string, v double")
    top = sorted((r["k"], r["rank"]) for r in top_n_ties(df, "v", 2).collect())
    assert top == [("a", 1), ("b", 2), ("c", 2)]
    bottom = sorted((r["k"], r["rank"]) for r in top_n_ties(df, "v", -2).collect())
    assert bottom == [("b", 2), ("c", 2), ("d", 1)]


def test_level_order_breaks_ties_by_name(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 0.5)], "k string, v double")
    got = {r["k"]: r["level_order"] for r in level_order(df, "v", "k").collect()}
    assert got == {"c": 1, "a": 2, "b": 3}


def test_argmin_takes_the_first_minimum(spark):
    df = spark.createDataFrame([(0.0, 2.0), (0.5, 1.0), (1.0, 1.0)], "lambda double, rmse double")
    assert argmin(df, "rmse", "lambda").first()["lambda"] == 0.5


def test_log_target_round_trip(spark):
    df = spark.createDataFrame([(0.0,), (12.5,)], "rate double")
    rows = df.select(
        log_target("rate").alias("l"),
        from_log_target(log_target("rate")).alias("back"),
        from_log_target(log_target("rate"), "exp").alias("plain"),
    ).collect()
    assert rows[0]["l"] == 0.0 and rows[0]["back"] == 0.0 and rows[0]["plain"] == 1.0
    assert rows[1]["back"] == pytest.approx(12.5)


def test_round_half_to_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,)], "x double")
    assert [r[0] for r in df.select(F.bround("x", 0)).collect()] == [2.0, 4.0]


def test_t_quantile(spark):
    assert t_quantile_value(23) == pytest.approx(2.068658, abs=1e-6)
    assert t_quantile_value(1) == pytest.approx(12.7062, abs=1e-4)
    assert t_quantile_value(2) == pytest.approx(4.302653, abs=1e-6)
    row = spark.range(1).select(t_quantile(F.lit(23)).alias("t")).first()
    assert row["t"] == pytest.approx(2.068658, abs=1e-6)


def test_age_bands_and_order(spark):
    df = spark.createDataFrame([("75+ years",), (" 5-14 YEARS",), ("15-24 years",), ("other",), (None,)], "age string")
    rows = df.select(age_band("age").alias("b"), band_order(age_band("age")).alias("o")).collect()
    assert [(r["b"], r["o"]) for r in rows] == [
        ("75+ years", 6),
        ("5-14 years", 1),
        ("15-24 years", 2),
        (None, 7),
        (None, 7),
    ]


def test_name_normalisation():
    decomposed = "Célvania"
    assert normalize_name_text(" \tCélvania  ") == normalize_name_text(decomposed.upper())
    assert normalize_name_text("New   Seliholm") == "new seliholm"


def test_lookup_keeps_rows_and_refuses_ambiguous_names(spark):
    countries = spark.createDataFrame(
        [("AAA", "Aland", "Europe", "North"), ("BBB", "Borduria", "Asia", "East"), ("CCC", "Carpania", "Asia", "East")],
        "country_code string, country_name string, continent string, region string",
    )
    # Made-up alias table: "Saint Twin" is shared by two countries, so it must not resolve.
    aliases = spark.createDataFrame(
        [("Republic of Aland", "AAA"), ("Saint Twin", "BBB"), ("Saint Twin", "CCC")],
        "alias string, country_code string",
    )
    texts = spark.createDataFrame([("Aland",), ("ALAND ",), ("Nowhere",), ("saint  twin",)], "country_text string")
    got = {r["country_text"]: r["continent"] for r in country_lookup(texts, countries, aliases).collect()}
    assert got == {"Aland": "Europe", "ALAND ": "Europe", "Nowhere": None, "saint  twin": None}


def test_split_sizes_are_exact_per_stratum(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 101)], "id long, y double")
    split = stratified_split(df, "y", "id", 0.2, 1)
    per = {r["stratum"]: (r["n"], r["t"]) for r in split.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("t")).collect()}
    assert per == {1: (25, 5), 2: (25, 5), 3: (25, 5), 4: (25, 5)}


def test_split_ignores_partitioning(spark):
    df = spark.createDataFrame([(i, float(i % 37)) for i in range(500)], "id long, y double")
    a = {r["id"] for r in stratified_split(df, "y", "id").where("is_test").collect()}
    b = {r["id"] for r in stratified_split(df.repartition(7), "y", "id").where("is_test").collect()}
    assert a == b
    per = stratified_split(df, "y", "id").groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("t")).collect()
    assert all(r["t"] == math.ceil(0.2 * r["n"]) for r in per)


def test_quantiles_equal_interpolation_over_sorted_values(spark):
    values = [float((i * 7919) % 1013) / 7.0 for i in range(3000)]
    df = spark.createDataFrame([(x,) for x in [*values, None]], "x double")
    assert exact_quantiles(df, "x") == pytest.approx(np.quantile(values, QUARTILES), rel=1e-12)
    assert exact_quantiles(df.where("x < 0"), "x") == []
    assert exact_quantiles(df.limit(1), "x") == [values[0]] * 5


def test_split_with_most_values_equal(spark):
    values = [0.0] * 600 + [float(i) for i in range(1, 401)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, y double")
    assert exact_quantiles(df, "y") == pytest.approx(np.quantile(values, QUARTILES))
    split = stratified_split(df, "y", "id")
    per = split.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("t"))
    # The 0, 25 and 50% cuts coincide at 0, so the first stratum holds all values up to 75%.
    assert {(r["stratum"], r["n"], r["t"]) for r in per.collect()} == {(1, 750, 150), (2, 250, 50)}
    plan = split._jdf.queryExecution().toString()
    assert "Window" not in plan and "SinglePartition" not in plan


def test_split_of_an_empty_table(spark):
    df = spark.createDataFrame([], "id long, y double")
    assert stratified_split(df, "y", "id").columns == ["id", "y", "stratum", "is_test"]
    assert stratified_split(df, "y", "id").count() == 0
