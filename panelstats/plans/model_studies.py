"""Studies of the rate models: what drives them, and what other choices would have given.

Least-squares studies rest on one pass that sums the panel per combination of category levels (see
:mod:`..operators.moments`). Refits without a country, up to a year or for another target are then
small calculations on these sums.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.rates import from_log_target, log_target
from ..operators.effects import fit_on_combinations, key_combinations, score_combinations
from ..operators.models import predictions_by_size
from ..operators.moments import Moments, inverse, with_predictions
from ..session import join_small, materialize
from .cleaning import current_panel, parse_gdp, with_cleaning
from .modelling import CATEGORICAL, EFFECT_KEYS, NUMERIC, forest_model, holdout_split

FIRST_TEST_YEAR = 1995
OFFSETS = (0.1, 0.5, 1.0, 2.0, 5.0, 10.0)


# ---------------------------------------------------------------- influence of countries


def country_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each country pulls the least-squares fit, by refitting without it.

    ``leverage`` is the mean over the country's rows, ``shift`` how far the fitted values of all
    other rows move when it is left out."""
    panel = current_panel(spark, tables_dir).withColumn("rate_log", log_target("rate"))
    moments = Moments(panel, NUMERIC, ["rate_log"], CATEGORICAL, ["country_code"])
    everything, k = moments.all(), len(NUMERIC)
    scale = moments.scale[-1]
    full = everything.fit(k)
    spread = inverse(everything.terms(k)) if everything.rows else None
    result = []
    for code in sorted(set(moments.keys["country_code"])):
        own = moments.keys["country_code"] == code
        country = moments.of(own)
        others = moments.of(~own)
        leverage = float((spread * country.terms(k)).sum() / country.rows)
        row = [code, moments.keys["country"][own][0], int(country.rows), leverage, None, None, None]
        if others.rows:
            without = others.fit(k)
            moved = full - without
            n = others.rows
            shift = (moved * (others.terms(k) @ moved)).sum()
            errors = [others.squares(x)[0] for x in (full, without)]
            row[4:] = [float(np.sqrt(max(x, 0.0) / n) * scale) for x in (shift, *errors)]
        result.append(row)
    return spark.createDataFrame(
        result,
        "country_code string, country string, rows long, leverage double, shift double, "
        "rmse_full double, rmse_without double",
    )


# ---------------------------------------------------------------- other targets


def _skewness(name: str):
    return F.when(F.min(name) < F.max(name), F.skewness(name))


def target_transform_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skewness of the rate and of its transforms, and the holdout error of a fit to each.

    All eight targets share one pass and one set of terms. Errors are on the rate scale."""
    targets = {"identity": F.col("rate"), "sqrt": F.sqrt("rate")}
    targets |= {f"log_{i}": F.ln(F.lit(x) + F.col("rate")) for i, x in enumerate(OFFSETS)}
    rows = holdout_split(spark, tables_dir).withColumns(targets)
    moments = Moments(rows, NUMERIC, list(targets), CATEGORICAL, ["is_test"])
    is_test = moments.keys["is_test"].astype(bool)
    table = moments.predictions(spark, [(moments.of(~is_test), is_test)])
    test = rows.where("is_test")
    scored = with_predictions(test, moments, table.drop("is_test"), list(CATEGORICAL))
    cases = [
        ("identity", 0.0, "exact", "identity", lambda p: p),
        ("sqrt", 0.0, "exact", "sqrt", lambda p: F.greatest(p, F.lit(0.0)) ** 2),
        ("log", 1.0, "exp", f"log_{OFFSETS.index(1.0)}", F.exp),
    ]
    cases += [
        ("log", x, "exact", f"log_{i}", lambda p, x=x: F.exp(p) - F.lit(x))
        for i, x in enumerate(OFFSETS)
    ]
    errors = scored.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("fit_identity").isNull()).alias("skipped"),
        *[
            F.sqrt(F.avg((back(F.col(f"fit_{t}")) - F.col("rate")) ** 2)).alias(f"_e{i}")
            for i, (*_, t, back) in enumerate(cases)
        ],
    )
    skewness = rows.agg(*[_skewness(t).alias(f"_k_{t}") for t in targets])
    # Both have a single row.
    lines = [
        F.struct(
            F.lit(name).alias("transform"), F.lit(offset).alias("offset"),
            F.lit(inverse_name).alias("inverse"), F.col(f"_k_{t}").alias("skewness"), "rows",
            "skipped", F.col(f"_e{i}").alias("rmse"),
        )
        for i, (name, offset, inverse_name, t, _) in enumerate(cases)
    ]
    return errors.crossJoin(F.broadcast(skewness)).select(F.inline(F.array(*lines)))


# ---------------------------------------------------------------- forecasts of the next year


def _least_squares_backtest(panel: DataFrame, first_year: int) -> DataFrame:
    moments = Moments(panel, NUMERIC, ["rate_log"], CATEGORICAL, ["year"])
    years = moments.keys["year"].astype(int)
    tested = [t for t in sorted(set(years.tolist())) if t >= first_year]
    fits, so_far, summed = [], moments.of(years < first_year), first_year
    for t in tested:
        # Years are added one by one, so each row's sums are used once.
        so_far, summed = so_far + moments.of((years >= summed) & (years < t)), t
        fits.append((so_far, years == t))
    table = moments.predictions(panel.sparkSession, fits)
    scored = with_predictions(panel.where(F.col("year") >= first_year), moments, table)
    error = from_log_target("fit_rate_log") - F.col("rate")
    return scored.groupBy("year").agg(
        F.lit("lm").alias("model"), F.count("*").alias("rows"),
        F.count_if(F.col("fit_rate_log").isNull()).alias("skipped"),
        F.sqrt(F.avg(error**2)).alias("rmse"),
    )


def _effects_backtest(panel: DataFrame, first_year: int) -> DataFrame:
    """All years at once: the fits are groups of key combinations, one group per test year."""
    combos = materialize(key_combinations(panel, EFFECT_KEYS, "rate_log"), "year_combinations")
    cuts = combos.where(F.col("year") >= first_year).select(F.col("year").alias("cut")).distinct()
    history = combos.join(F.broadcast(cuts), F.col("year") < F.col("cut"))
    effects, _ = fit_on_combinations(history, EFFECT_KEYS, [0.0], within=["cut"])
    tested = panel.where(F.col("year") >= first_year).groupBy(*dict.fromkeys(EFFECT_KEYS)).agg(
        F.count("*").alias("_n"), F.sum("rate").alias("_r"), F.sum(F.col("rate") ** 2).alias("_rr")
    )
    tested = materialize(tested.withColumn("cut", F.col("year")), "tested_combinations")
    scored = score_combinations(
        tested, materialize(effects, "yearly_effects"), EFFECT_KEYS, within=["cut"]
    )
    guess = from_log_target("_pred")
    squares = F.col("_n") * guess**2 - 2 * guess * F.col("_r") + F.col("_rr")
    errors = scored.groupBy("year").agg(
        F.sum("_n").alias("_scored"),
        F.sqrt(F.greatest(F.lit(0.0), F.sum(squares)) / F.sum("_n")).alias("rmse"),
    )
    counts = tested.groupBy("year").agg(F.sum("_n").alias("rows"))
    return counts.join(errors, "year", "left").select(
        "year", F.lit("effects").alias("model"), "rows",
        (F.col("rows") - F.coalesce("_scored", F.lit(0))).alias("skipped"), "rmse",
    )


def yearly_backtest(
    spark: SparkSession, tables_dir: str, first_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Error of both models as forecasts: trained on all earlier years, tested on the next one."""
    panel = current_panel(spark, tables_dir).withColumn("rate_log", log_target("rate"))
    return _least_squares_backtest(panel, first_year).unionByName(
        _effects_backtest(panel, first_year)
    )


# ---------------------------------------------------------------- forest sizes


def forest_tuning(spark: SparkSession, tables_dir: str, num_trees: int = 500) -> DataFrame:
    """Holdout error of forests of 50, 100, ... trees, all cut from one forest."""
    test = holdout_split(spark, tables_dir).where("is_test")
    scored, columns = predictions_by_size(forest_model(spark, tables_dir, num_trees), test)
    errors = scored.agg(
        F.count("*").alias("rows"),
        *[F.sqrt(F.avg((F.col(c) - F.col("rate_log")) ** 2)).alias(f"_log_{c}") for c in columns.values()],
        *[F.sqrt(F.avg((from_log_target(c) - F.col("rate")) ** 2)).alias(c) for c in columns.values()],
    )
    lines = [
        F.struct(F.lit(n).alias("trees"), "rows", F.col(f"_log_{c}").alias("log_rmse"), F.col(c).alias("rmse"))
        for n, c in columns.items()
    ]
    return errors.select(F.inline(F.array(*lines)))


# ---------------------------------------------------------------- associations of predictors

ASSOCIATED_NUMBERS = ("population", "year", "gdp_per_capita", "gdp_for_year", "hdi", "rate")
ASSOCIATED_CATEGORIES = ("continent", "country", "sex", "age", "generation")


def _correlations(panel: DataFrame) -> DataFrame:
    pairs = list(combinations(ASSOCIATED_NUMBERS, 2))
    measures = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        measures += [
            F.count_if(both).alias(f"_n{i}"), varies.alias(f"_v{i}"), F.covar_pop(x, y).alias(f"_c{i}"),
            (F.stddev_pop(x) * F.stddev_pop(y)).alias(f"_s{i}"),
        ]
    lines = []
    for i, (a, b) in enumerate(pairs):
        r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(f"_c{i}", f"_s{i}")))
        lines.append(
            F.struct(
                F.lit(a).alias("left_column"), F.lit(b).alias("right_column"),
                F.lit("pearson").alias("measure"), F.col(f"_n{i}").alias("rows"),
                F.when(F.col(f"_v{i}"), r).alias("association"),
            )
        )
    return panel.agg(*measures).select(F.inline(F.array(*lines)))


def _contingencies(panel: DataFrame) -> DataFrame:
    """Cramér's V of all pairs from one table of counts, a row per combination of levels."""
    counts = materialize(panel.groupBy(*ASSOCIATED_CATEGORIES).agg(F.count("*").alias("n")), "levels")
    pairs = [
        F.struct(
            F.lit(a).alias("left_column"), F.lit(b).alias("right_column"), F.col(a).alias("left"),
            F.col(b).alias("right"),
        )
        for a, b in combinations(ASSOCIATED_CATEGORIES, 2)
    ]
    names = ["left_column", "right_column"]
    cells = (
        counts.select("n", F.inline(F.array(*pairs)))
        .where("left is not null and right is not null")
        .groupBy(*names, "left", "right")
        .agg(F.sum("n").cast("double").alias("n"))
    )
    of_left, of_right = (
        F.sum("n").over(Window.partitionBy(*names, side)) for side in ("left", "right")
    )
    shares = cells.withColumn("share", F.col("n") / of_left * F.col("n") / of_right)
    levels = F.least(F.count_distinct("left"), F.count_distinct("right"))
    found = shares.groupBy(*names).agg(
        F.sum("n").cast("long").alias("rows"), levels.alias("k"), F.sum("share").alias("share")
    )
    chi2_per_row = F.greatest(F.lit(0.0), F.col("share") - 1)
    association = F.least(F.lit(1.0), F.sqrt(F.try_divide(chi2_per_row, F.col("k") - 1)))
    every = counts.sparkSession.createDataFrame(
        list(combinations(ASSOCIATED_CATEGORIES, 2)), ", ".join(f"{n} string" for n in names)
    )
    return every.join(F.broadcast(found), names, "left").select(
        *names, F.lit("cramers_v").alias("measure"), F.coalesce("rows", F.lit(0)).alias("rows"),
        F.when(F.col("k") > 1, association).alias("association"),
    )


def predictor_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely candidate predictors go together: correlations of numbers, Cramér's V of
    categories. Each pair counts the rows that have both."""
    panel = current_panel(spark, tables_dir)
    numbers = panel.withColumn("gdp_for_year", parse_gdp()).select(
        *[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in ASSOCIATED_NUMBERS]
    )
    return _correlations(numbers).unionByName(_contingencies(panel))


# ---------------------------------------------------------------- development index


def filled_index(panel: DataFrame) -> DataFrame:
    """The human development index per country and year, gaps filled from the years around them.

    Between two known years the index runs in a straight line, beyond them it stays. Countries
    without any known year are left out. The result has a row per country and year."""
    known = panel.groupBy("country_code", "year").agg(F.avg(F.nanvl("hdi", F.lit(None))).alias("known"))
    year_known = F.when(F.col("known").isNotNull(), F.struct("year", "known"))
    before = Window.partitionBy("country_code").orderBy("year")
    after = before.rowsBetween(0, Window.unboundedFollowing)
    around = known.withColumn("a", F.last(year_known, True).over(before)).withColumn(
        "b", F.first(year_known, True).over(after)
    )
    share = F.try_divide(F.col("year") - F.col("a.year"), F.col("b.year") - F.col("a.year"))
    between = F.col("a.known") + F.coalesce(share, F.lit(0.0)) * (F.col("b.known") - F.col("a.known"))
    filled = F.coalesce(between, "a.known", "b.known")
    return around.select("country_code", "year", filled.alias("hdi_filled")).where(
        "hdi_filled is not null"
    )


def hdi_added_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout error of least squares with and without the development index, on equal rows."""
    index = materialize(filled_index(current_panel(spark, tables_dir)), "filled_index")
    rows = holdout_split(spark, tables_dir)
    rows = join_small(rows, index, ["country_code", "year"], "left")
    rows = materialize(rows, "rows_with_index")
    parts = []
    for model, numeric in (("base", NUMERIC), ("with_hdi", (*NUMERIC, "hdi_filled"))):
        usable = rows.where("hdi_filled is not null")
        moments = Moments(usable, numeric, ["rate_log"], CATEGORICAL, ["is_test"])
        is_test = moments.keys["is_test"].astype(bool)
        table = moments.predictions(spark, [(moments.of(~is_test), is_test)])
        scored = with_predictions(
            rows.where("is_test"), moments, table.drop("is_test"), list(CATEGORICAL)
        )
        fit = F.when(F.col("hdi_filled").isNotNull(), F.col("fit_rate_log"))
        parts.append(
            scored.agg(
                F.count("*").alias("rows"), F.count_if(fit.isNull()).alias("skipped"),
                F.sqrt(F.avg((from_log_target(fit) - F.col("rate")) ** 2)).alias("rmse"),
            ).select(F.lit(model).alias("model"), "rows", "skipped", "rmse")
        )
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NUMBER_VIEW = """, numbers AS (
  SELECT population, year, gdp_per_capita, rate, CASE WHEN NOT isnan(hdi) THEN hdi END AS hdi,
         CASE WHEN regexp_matches(regexp_replace(gdp_for_year, '[\\s,]', '', 'g'), '^[0-9]+$')
              THEN TRY_CAST(regexp_replace(gdp_for_year, '[\\s,]', '', 'g') AS BIGINT) END
           AS gdp_for_year
  FROM current_panel)"""

PREDICTOR_ASSOCIATIONS_SQL = with_cleaning(
    _NUMBER_VIEW
    + "\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{a}' AS left_column, '{b}' AS right_column, 'pearson' AS measure,
       count(*) AS rows, corr({a}, {b}) AS association
FROM numbers WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
        for a, b in combinations(ASSOCIATED_NUMBERS, 2)
    )
    + "\nUNION ALL\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{a}', '{b}', 'cramers_v', CAST(sum(n) AS BIGINT),
       sqrt(sum((n - e) ** 2 / e) / sum(n) / (least(count(DISTINCT a), count(DISTINCT b)) - 1))
FROM (SELECT a, b, coalesce(n, 0) AS n, CAST(ra AS DOUBLE) * rb / sum(coalesce(n, 0)) OVER () AS e
      FROM (SELECT {a} AS a, count(*) AS ra FROM current_panel GROUP BY {a})
      CROSS JOIN (SELECT {b} AS b, count(*) AS rb FROM current_panel GROUP BY {b})
      LEFT JOIN (SELECT {a} AS a, {b} AS b, count(*) AS n FROM current_panel GROUP BY ALL)
      USING (a, b))"""
        for a, b in combinations(ASSOCIATED_CATEGORIES, 2)
    )
)
