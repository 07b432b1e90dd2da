"""Age-adjusted, matched and smoothed rates, trends and vintages on small made-up panels."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from panelstats.operators.aggregate import annotate, pooled_rates
from panelstats.operators.effects import predict_from_effects
from panelstats.plans import cleaning, comparable_rates, exploration, publication

PANEL = (
    "country_code string, country string, area string, year int, sex string, age string, "
    "cases long, population long"
)


@pytest.fixture
def with_panel(spark, monkeypatch):
    """Run a job on rows made up for the test instead of a folder's current panel."""

    def run(job, rows, module=comparable_rates):
        panel = spark.createDataFrame(rows, PANEL)
        monkeypatch.setattr(module, "current_panel", lambda *_: panel)
        return job(spark, "made up")

    return run


def cell(code="A", area="1", year=2000, sex="male", age="young", cases=1, population=1000):
    return (code, f"Land {code}", area, year, sex, age, cases, population)


def test_age_standardised_rates(with_panel):
    rows = [
        cell(age="young", cases=1, population=1000), cell(age="old", cases=30, population=1000),
        cell("B", age="young", cases=3, population=5000), cell("B", age="old", cases=9, population=1000),
        cell("C", age="old", cases=5, population=2000),
    ]
    found = {r["country_code"]: r for r in with_panel(comparable_rates.age_standardised_rates, rows).collect()}
    # 6,000 of 10,000 people are young.
    assert found["A"]["rate"] == pytest.approx(1550)
    assert found["A"]["standardised_rate"] == pytest.approx(0.6 * 100 + 0.4 * 3000)
    assert found["B"]["standardised_rate"] == pytest.approx(0.6 * 60 + 0.4 * 900)
    assert found["C"]["standardised_rate"] is None and found["C"]["bands"] == 1


def test_matched_trend_ignores_series_that_come_and_go(with_panel):
    rows = [
        cell(year=2000, cases=10, population=100_000), cell(year=2001, cases=20, population=100_000),
        cell(area="2", year=2001, cases=90, population=100_000),
        cell(area="3", year=2003, cases=5, population=100_000),
        cell(area="3", year=2004, cases=5, population=100_000),
    ]
    found = sorted(with_panel(comparable_rates.matched_rate_trend, rows).collect())
    assert [r["chained_index"] for r in found] == [100, 200, None, None]
    assert [r["matched"] for r in found] == [0, 1, 0, 1]
    assert (found[1]["rate"], found[1]["rate_previous"], found[1]["rate_current"]) == (55, 10, 20)


def test_smoothed_rates_follow_chance(with_panel):
    rows = [cell(cases=10), cell(area="2", cases=50), cell("B", area="3", cases=7)]
    found = {r["area"]: r for r in with_panel(comparable_rates.smoothed_area_rates, rows).collect()}
    assert found["1"]["weight"] == pytest.approx(0.925)
    assert [found[a]["smoothed_rate"] for a in "123"] == pytest.approx([1150, 4850, 700])


def turn_by_hand(years, rates):
    def fit(*terms):
        x = np.column_stack([np.ones(len(years)), years - years.mean(), *terms])
        b = np.linalg.lstsq(x, rates, rcond=None)[0]
        return ((rates - x @ b) ** 2).sum(), b

    straight = fit()[0]
    tried = [(*fit(np.maximum(0, years - k)), k) for k in years[2:-2]]
    error, b, k = min(tried, key=lambda t: (round(t[0] / straight, 10), t[2]))
    return k, b[1], b[1] + b[2], 1 - error / straight


def test_turning_points(spark):
    rng = np.random.default_rng(5)
    series = {"up and down": ([1990, 1991, 1992, 1993, 1994], [1, 2, 3, 2, 1])}
    for i in range(15):
        years = np.sort(rng.choice(np.arange(1985, 2017), rng.integers(5, 32), replace=False))
        series[f"s{i}"] = (years, rng.uniform(0, 30, len(years)))
    flat = {"line": (range(1990, 2000), [0.1 * i for i in range(10)]), "flat": (range(1990, 2000), [7.7] * 10),
            "short": ([1, 2, 3, 4], [1, 5, 2, 9])}
    rows = [(n, int(y), float(r)) for n, (ys, rs) in (series | flat).items() for y, r in zip(ys, rs)]
    table = spark.createDataFrame(rows, "name string, year int, rate double")
    found = {r["name"]: tuple(r)[1:] for r in comparable_rates.turning_points(table, ["name"]).collect()}
    assert found["up and down"] == pytest.approx((5, 1992, 1, -1, 1))
    for name in flat:
        assert found[name][1:] == (None,) * 4
    for name, (years, rates) in series.items():
        assert found[name][1:] == pytest.approx(turn_by_hand(np.array(years, float), np.array(rates, float)))


def test_vintages_follow_revisions(spark):
    def record(i, area, cases, *day, year=1999):
        return (i, "A", area, year, "male", "old", cases, 1000, dt.datetime(*day))

    rows = [
        record(1, "1", 10, 2000, 5, 1), record(1, "1", 10, 2000, 5, 1),  # a copy
        record(2, "1", 30, 2002, 1, 1), record(3, "1", 20, 2002, 1, 1),  # the larger id wins a tie
        record(4, "2", 0, 2003, 7, 1),
    ]
    table = spark.createDataFrame(
        rows, "record_id long, country_code string, area string, year int, sex string, age string, "
        "cases long, population long, released_at timestamp_ntz",
    )
    found = sorted(map(tuple, publication.vintages(table).collect()))
    assert found == [
        (2000, 1999, 1, 1000.0), (2001, 1999, 1, 1000.0), (2002, 1999, 1, 2000.0), (2003, 1999, 2, 1000.0),
    ]
    assert publication.vintages(table.limit(0)).count() == 0


def test_last_vintage_is_the_current_rate(spark, sf001):
    found = publication.rate_vintages(spark, sf001).collect()
    last = max(r["vintage"] for r in found)
    current = {r["year"]: r["rate"] for r in exploration.rate_by_year(spark, sf001).collect()}
    assert {r["year"]: r["rate"] for r in found if r["vintage"] == last} == pytest.approx(current)


def test_mean_rate_of_a_named_and_an_unknown_country(spark, sf001):
    rates = cleaning.current_panel(spark, sf001).where("country = 'Arica'").select("rate").toPandas()["rate"]
    known = exploration.country_mean_rate(spark, sf001, "  aRICA ", digits=1).first()
    assert known[:3] == ("Arica", len(rates), pytest.approx(rates.mean()))
    assert known[3] == pytest.approx(round(rates.mean(), 1))
    unknown = exploration.country_mean_rate(spark, sf001, "Nowhere").collect()
    assert [tuple(r) for r in unknown] == [("Nowhere", 0, None, None)]


def test_null_keys_belong_to_the_null_group(spark):
    df = spark.createDataFrame(
        [(None, 1, 10), (None, 3, 10), ("x", 5, 10)], "k string, cases long, population long"
    )
    rates = pooled_rates(df, ["k"]).select("k", "rate")
    found = annotate(df, rates, ["k"])
    assert found.columns == ["k", "cases", "population", "rate"]
    assert sorted((r["cases"], r["rate"]) for r in found.collect()) == [(1, 20_000), (3, 20_000), (5, 50_000)]


def test_a_null_level_has_an_effect(spark):
    effects = spark.createDataFrame(
        [(0, "mean", None, 2.0), (1, "k", None, 0.5), (1, "k", "x", -1.0)],
        "step int, key_name string, level string, effect double",
    )
    df = spark.createDataFrame([(None,), ("x",), ("new",)], "k string")
    found = predict_from_effects(df, effects, ["k"])
    assert {r["k"]: r["prediction"] for r in found.collect()} == {None: 2.5, "x": 1.0, "new": 2.0}
