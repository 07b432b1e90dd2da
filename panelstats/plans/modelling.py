"""Predicting the log rate: holdout splits, least squares, forests and additive effects.

The target is rate_log = ln(1 + rate). Predictors are continent, population, country, sex,
year, age and GDP per capita. The holdout is a reproducible, exactly sized stratified split;
models are fitted on its training rows, scored on its test rows and compared by RMSE after
returning predictions to the rate scale with exp(p) - 1.

Splits, fitted models and the scored holdout are materialised once per session and tables
folder, because several reports read them.
"""

from __future__ import annotations

import math
import threading

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rates import from_log_target, log_target
from ..operators.effects import (
    fit_on_combinations,
    key_combinations,
    predict_rows,
    score_combinations,
    sweep_rmse,
)
from ..operators.models import (
    FittedModel,
    fit_forest,
    fit_numeric_terms,
    fit_ols,
    target_order,
)
from ..operators.ranking import argmin
from ..operators.split import stratified_split
from ..operators.validate import AGE_BANDS
from ..session import join_small, materialize, scratch_path
from ..sources import tables
from .cleaning import current_panel, with_cleaning

PREDICTORS = ("continent", "population", "country", "sex", "year", "age", "gdp_per_capita")
NUMERIC = ("population", "year", "gdp_per_capita")
CATEGORICAL = ("continent", "country", "sex", "age")
BASELINES = {"age": AGE_BANDS[0]}
# The keys of the additive effects model in fitting order; GDP per capita appears twice.
EFFECT_KEYS = ("sex", "country", "year", "age", "gdp_per_capita", "gdp_per_capita")
LAMBDAS = tuple(i * 0.5 for i in range(31))  # 0, 0.5, ..., 15
SEED = 1
HOLDOUT = 0.2
TRIM_YEAR = 2016

_MEMO: dict[tuple, object] = {}
_LOCK = threading.RLock()


def _memo(spark: SparkSession, tables_dir: str, name: str, build):
    version = tables.tables_version(spark, tables_dir)
    key = (spark.sparkContext.applicationId, tables_dir, version, name)
    with _LOCK:
        if key not in _MEMO:
            _MEMO[key] = build()
        return _MEMO[key]


def _with_target(panel: DataFrame) -> DataFrame:
    return panel.withColumn("rate_log", log_target("rate"))


# ---------------------------------------------------------------- splits


def top_rate_country(panel: DataFrame) -> DataFrame:
    """One row: the country with the highest pooled rate (ties: first name)."""
    per = panel.groupBy("country").agg(
        (F.sum("cases").cast("double") * 100000 / F.sum("population").cast("double")).alias("r")
    )
    return per.orderBy(F.desc("r"), F.asc("country")).limit(1).select("country")


def trimmed_panel(panel: DataFrame) -> DataFrame:
    """The panel without the sparse final year and without the highest-rate country."""
    kept = panel.where(F.col("year") != TRIM_YEAR)
    # Looked up once, not again by every job that reads the trimmed rows.
    top = top_rate_country(panel).where("country is not null").first()
    return kept.where(~F.col("country").eqNullSafe(top["country"])) if top else kept


def split_rows(panel: DataFrame) -> DataFrame:
    """Panel rows with rate_log, stratum and is_test; training and holdout rows are written to
    folders of their own."""
    split = stratified_split(_with_target(panel), "rate", "record_id", HOLDOUT, SEED)
    folder = scratch_path(panel.sparkSession, "split")
    # Written one after the other: a single partitioned write would sort all rows first.
    for name, half in (("false", ~F.col("is_test")), ("true", F.col("is_test"))):
        materialize(split.where(half).drop("is_test"), "", f"{folder}/is_test={name}")
    return panel.sparkSession.read.schema(split.schema).parquet(folder)


def _split(spark: SparkSession, tables_dir: str, scenario: str) -> DataFrame:
    def build():
        panel = current_panel(spark, tables_dir)
        if scenario == "without_2016":
            panel = panel.where(F.col("year") != TRIM_YEAR)
        elif scenario == "trimmed":
            panel = trimmed_panel(panel)
        return split_rows(panel)

    return _memo(spark, tables_dir, f"split:{scenario}", build)


def stratified_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 20% holdout of the current panel, stratified on rate quartiles."""
    return _split(spark, tables_dir, "all").select("record_id", "stratum", "is_test")


def trimmed_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same holdout drawn after dropping 2016 and the highest-rate country."""
    return _split(spark, tables_dir, "trimmed").select("record_id", "stratum", "is_test")


def write_split(
    spark: SparkSession, tables_dir: str, train_path: str, test_path: str, scenario: str = "all"
) -> tuple[DataFrame, DataFrame]:
    """Write the training rows and the holdout rows of a scenario's split as two tables."""
    rows = _split(spark, tables_dir, scenario)
    train = materialize(rows.where(~F.col("is_test")), "", train_path)
    test = materialize(rows.where(F.col("is_test")), "", test_path)
    return train, test


# ---------------------------------------------------------------- additive effects


def _effects_fit(panel: DataFrame, lambdas, keys=EFFECT_KEYS):
    combos = key_combinations(_with_target(panel), keys, "rate_log")
    return fit_on_combinations(combos, keys, lambdas)


def _panel_effects(spark: SparkSession, tables_dir: str, lambdas) -> tuple[DataFrame, DataFrame]:
    """The effects fit on the current panel, once per session and set of penalties (its state
    is written, so the jobs that share it read tables)."""
    lambdas = tuple(float(v) for v in lambdas)
    return _memo(
        spark,
        tables_dir,
        f"effects:{lambdas}",
        lambda: _effects_fit(current_panel(spark, tables_dir), lambdas),
    )


def effects_fit(spark: SparkSession, tables_dir: str, lam: float = 0.0) -> DataFrame:
    """Global mean, then one penalised effect per level of sex, country, year, age and GDP per
    capita (twice), each fitted on the running residual."""
    effects, _ = _panel_effects(spark, tables_dir, [lam])
    return effects.drop("lambda")


def effects_predict(spark: SparkSession, tables_dir: str, lam: float = 0.0) -> DataFrame:
    """Log-scale predictions of the additive effects model for every panel row."""
    panel = _with_target(current_panel(spark, tables_dir))
    _, fitted = _panel_effects(spark, tables_dir, [lam])
    scored = predict_rows(panel, fitted, EFFECT_KEYS, lam)
    return scored.select("record_id", "rate_log", "prediction")


def lambda_sweep(
    spark: SparkSession, tables_dir: str, fit_rows: DataFrame | None = None
) -> DataFrame:
    """RMSE (log scale) of the additive model for 31 penalties 0, 0.5, ..., 15, fitted and
    scored on the same rows (all current panel rows by default)."""
    if fit_rows is None:
        _, fitted = _panel_effects(spark, tables_dir, LAMBDAS)
    else:
        _, fitted = _effects_fit(fit_rows, LAMBDAS)
    return sweep_rmse(fitted).select("lambda", "rmse")


def best_lambda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The penalty with the smallest sweep RMSE; ties go to the smallest penalty."""
    return argmin(lambda_sweep(spark, tables_dir), "rmse", "lambda").select("lambda", "rmse")


def shrunken_effects(
    spark: SparkSession, tables_dir: str, key: str = "country", lam: float = 0.0
) -> DataFrame:
    """Penalised mean deviation of the log rate per level of one key, with level counts."""
    effects, _ = _effects_fit(current_panel(spark, tables_dir), [lam], keys=(key,))
    return effects.where(F.col("step") == 1).select("key_name", "level", "n", "effect")


# ---------------------------------------------------------------- design and encodings


def design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse design matrix of the model formula: one row per panel row and non-zero term.

    Baselines are the first level in code-point order, and the youngest band for age."""
    panel = current_panel(spark, tables_dir)
    terms = [
        F.struct(F.lit("intercept").alias("term"), F.lit(1.0).alias("value")),
        *[
            F.struct(F.lit(c).alias("term"), F.col(c).cast("double").alias("value"))
            for c in NUMERIC
        ],
    ]
    firsts = panel.agg(
        *[F.min(c).alias(f"_first_{c}") for c in CATEGORICAL if c not in BASELINES]
    )
    with_base = panel.crossJoin(F.broadcast(firsts))
    for c in CATEGORICAL:
        base = F.lit(BASELINES[c]) if c in BASELINES else F.col(f"_first_{c}")
        terms.append(
            F.when(
                F.col(c) != base,
                F.struct(F.concat(F.lit(f"{c}="), F.col(c)).alias("term"), F.lit(1.0).alias("value")),
            )
        )
    exploded = with_base.select("record_id", F.explode(F.array_compact(F.array(*terms))).alias("t"))
    return exploded.select("record_id", "t.term", "t.value")


def target_order_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levels of continent, country, sex and age ranked by mean log rate on training rows."""
    train = _split(spark, tables_dir, "all").where(~F.col("is_test"))
    return target_order(train, CATEGORICAL, "rate_log").select(
        "predictor", "level", "rows", "mean_rate_log", "level_order"
    )


# ---------------------------------------------------------------- least squares and forest


def effects_holdout_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE (log scale) per penalty on the holdout rows, fitted on the training rows only.

    ``is_best`` marks the smallest penalty with the lowest RMSE."""
    split = _split(spark, tables_dir, "all")
    effects, _ = _effects_fit(split.where(~F.col("is_test")), LAMBDAS)
    holdout = key_combinations(split.where(F.col("is_test")), EFFECT_KEYS, "rate_log")
    scored = score_combinations(holdout, materialize(effects, "effects"), EFFECT_KEYS)
    sweep = materialize(sweep_rmse(scored), "holdout_sweep")
    # Both sides of these joins have one row or one row per penalty.
    best = argmin(sweep, "rmse", "lambda").select(F.col("lambda").alias("_best"))
    rows = holdout.agg(F.sum("_n").cast("long").alias("rows"))
    return sweep.crossJoin(F.broadcast(rows)).crossJoin(F.broadcast(best)).select(
        "lambda", "rows", "rmse", (F.col("lambda") == F.col("_best")).alias("is_best")
    )


def _ols_model(spark: SparkSession, tables_dir: str, scenario: str = "all") -> FittedModel:
    def build():
        train = _split(spark, tables_dir, scenario).where(~F.col("is_test"))
        return fit_ols(train, "rate_log", NUMERIC, CATEGORICAL, BASELINES, "lm")

    return _memo(spark, tables_dir, f"ols:{scenario}", build)


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current panel with rate_log, stratum and is_test; written once per session."""
    return _split(spark, tables_dir, "all")


def forest_model(spark: SparkSession, tables_dir: str, num_trees: int = 500) -> FittedModel:
    """The forest fitted on the training rows, once per session."""
    return _forest_model(spark, tables_dir, num_trees=num_trees)


def _forest_model(
    spark: SparkSession, tables_dir: str, scenario: str = "all", num_trees: int = 500
) -> FittedModel:
    def build():
        train = _split(spark, tables_dir, scenario).where(~F.col("is_test"))
        model, _ = fit_forest(
            train,
            "rate_log",
            NUMERIC,
            CATEGORICAL,
            PREDICTORS,
            num_trees=num_trees,
            seed=SEED,
            prediction_col="rf",
        )
        return model

    return _memo(spark, tables_dir, f"forest:{scenario}:{num_trees}", build)


def save_models(
    spark: SparkSession, tables_dir: str, path: str, num_trees: int = 500
) -> None:
    """Keep the fitted least-squares and forest pipelines for scoring new rows."""
    _ols_model(spark, tables_dir).save(f"{path}/ols")
    _forest_model(spark, tables_dir, num_trees=num_trees).save(f"{path}/forest")


def ols_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fitted values (log scale) for every panel row, fitted on training rows."""
    rows = _split(spark, tables_dir, "all")
    scored = _ols_model(spark, tables_dir).transform(rows)
    return scored.select("record_id", "is_test", "rate_log", F.col("lm").alias("prediction"))


def ols_fixed_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares over all rows with year as a category and no continent: coefficients of
    population and GDP per capita (NULL when not identified) and the training RMSE."""
    rows = _with_target(current_panel(spark, tables_dir)).withColumn(
        "year_level", F.col("year").cast("string")
    )
    fit = fit_numeric_terms(
        rows,
        "rate_log",
        ["population", "gdp_per_capita"],
        ["country", "sex", "year_level", "age"],
    )
    result = (
        fit.rows, fit.coefficients["population"], fit.coefficients["gdp_per_capita"], fit.rmse
    )
    return spark.createDataFrame(
        [result],
        "rows long, population_coef double, gdp_per_capita_coef double, train_rmse double",
    )


def _scored_holdout(spark: SparkSession, tables_dir: str, scenario: str = "all") -> DataFrame:
    def build():
        test = _split(spark, tables_dir, scenario).where(F.col("is_test"))
        scored = _ols_model(spark, tables_dir, scenario).transform(test)
        scored = _forest_model(spark, tables_dir, scenario).transform(scored)
        return materialize(
            scored.select("record_id", "year", "population", "rate", "rate_log", "lm", "rf"),
            f"scored_holdout_{scenario}",
        )

    return _memo(spark, tables_dir, f"scored:{scenario}", build)


def forest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest predictions (log scale) for the holdout rows."""
    scored = _scored_holdout(spark, tables_dir)
    return scored.select("record_id", "rate_log", F.col("rf").alias("prediction"))


def _long(scored: DataFrame) -> DataFrame:
    return scored.unpivot(
        ["record_id", "year", "population", "rate", "rate_log"], ["lm", "rf"], "model", "prediction"
    )


def _metrics(scored: DataFrame) -> DataFrame:
    long = _long(scored).withColumn("predicted_rate", from_log_target("prediction"))
    return long.groupBy("model").agg(
        F.lit("rate").alias("scale"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction").isNull()).alias("skipped"),
        F.sqrt(F.avg((F.col("predicted_rate") - F.col("rate")) ** 2)).alias("rmse"),
    )


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares against forest on the holdout: RMSE on the rate scale."""
    metrics = _metrics(_scored_holdout(spark, tables_dir))
    return materialize(
        metrics.select("model", "scale", "rows", "skipped", "rmse"), "model_comparison"
    )


def scenario_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model comparison on the full panel and on the trimmed panel."""
    parts = [
        _metrics(_scored_holdout(spark, tables_dir, s)).withColumn("scenario", F.lit(s))
        for s in ("all", "trimmed")
    ]
    metrics = parts[0].unionByName(parts[1])
    return materialize(
        metrics.select("scenario", "model", "scale", "rows", "skipped", "rmse"),
        "scenario_comparison",
    )


def write_scored_holdouts(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write each scenario's scored holdout and the comparison table under ``path``."""
    for s in ("all", "trimmed"):
        materialize(_scored_holdout(spark, tables_dir, s), "", f"{path}/scored_{s}")
    materialize(scenario_comparison(spark, tables_dir), "", f"{path}/comparison")


def holdout_predictions_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored holdout in long form: one row per test row and model."""
    long = _long(_scored_holdout(spark, tables_dir))
    return long.select(
        "record_id", "model", "rate", "prediction", from_log_target("prediction").alias("predicted_rate")
    )


def actual_vs_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population-weighted yearly holdout rate of the actuals and of each model."""
    scored = _scored_holdout(spark, tables_dir)
    series = scored.select(
        "year",
        "population",
        F.col("rate").alias("actual"),
        from_log_target("lm").alias("lm"),
        from_log_target("rf").alias("rf"),
    ).unpivot(["year", "population"], ["actual", "lm", "rf"], "series", "value")
    present = series.where(F.col("value").isNotNull())
    return present.groupBy("year", "series").agg(
        (F.sum(F.col("value") * F.col("population")) / F.sum(F.col("population").cast("double"))).alias(
            "rate"
        )
    )


def log_scale_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-effects least squares (year as a category, no continent) on three nested
    scenarios, each with its own split drawn after filtering, scored on the log scale."""
    parts = []
    for s in ("all", "without_2016", "trimmed"):
        rows = _split(spark, tables_dir, s).withColumn("year_level", F.col("year").cast("string"))
        train = rows.where(~F.col("is_test"))
        model = fit_ols(
            train,
            "rate_log",
            ["population", "gdp_per_capita"],
            ["country", "sex", "year_level", "age"],
            BASELINES,
            "fit",
        )
        test = model.transform(rows.where(F.col("is_test")))
        parts.append(
            test.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("fit").isNull()).alias("skipped"),
                F.sqrt(F.avg((F.col("fit") - F.col("rate_log")) ** 2)).alias("rmse"),
            ).select(F.lit(s).alias("scenario"), F.lit("log").alias("scale"), "rows", "skipped", "rmse")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_submissions(
    spark: SparkSession, tables_dir: str, models_path: str | None = None
) -> DataFrame:
    """Valid delivered cells scored with the least-squares model: the one that
    :func:`save_models` kept under ``models_path``, or one fitted on the folder's panel."""
    from .submissions import valid_submissions

    subs = valid_submissions(spark, tables_dir)
    if models_path:
        scored = PipelineModel.load(f"{models_path}/ols").transform(subs)
    else:
        scored = _ols_model(spark, tables_dir).transform(subs)
    return scored.select(
        "line_id", F.col("lm").alias("prediction"), from_log_target("lm").alias("predicted_rate")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _split_sql(source: str, name: str) -> str:
    """CTEs ``<name>_cuts`` and ``<name>`` (record_id, stratum, is_test, rate) over ``source``."""
    qs = ", ".join(f"quantile_cont(rate, {p})" for p in (0.0, 0.25, 0.5, 0.75, 1.0))
    return f""", {name}_cuts AS (SELECT list_sort(list_distinct([{qs}])) AS d FROM {source}),
{name}_strat AS (
  SELECT s.*, CAST(1 + len(list_filter(d[2:len(d) - 1], lambda c: s.rate > c)) AS INTEGER) AS stratum,
         md5('{SEED}:' || CAST(s.record_id AS VARCHAR)) AS draw
  FROM {source} s, {name}_cuts),
{name} AS (
  SELECT * EXCLUDE (draw, pos, n), pos <= ceil({HOLDOUT} * n) AS is_test FROM (
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY draw, record_id) AS pos,
           count(*) OVER (PARTITION BY stratum) AS n
    FROM {name}_strat) r)"""


_TRIMMED_SOURCE = f""", top_country AS (
  SELECT country FROM current_panel GROUP BY country
  ORDER BY CAST(sum(cases) AS DOUBLE) * 100000 / CAST(sum(population) AS DOUBLE) DESC, country
  LIMIT 1),
trimmed_rows AS (
  SELECT * FROM current_panel
  WHERE year <> {TRIM_YEAR} AND country NOT IN (SELECT country FROM top_country))"""

STRATIFIED_HOLDOUT_SPLIT_SQL = with_cleaning(
    _split_sql("current_panel", "split") + "\nSELECT record_id, stratum, is_test FROM split"
)
TRIMMED_HOLDOUT_SPLIT_SQL = with_cleaning(
    _TRIMMED_SOURCE
    + _split_sql("trimmed_rows", "split")
    + "\nSELECT record_id, stratum, is_test FROM split"
)


def _effects_sql(keys, lam_source: str, final: str) -> str:
    """CTEs fitting the additive model for every lambda of ``lam_source`` (a (lam) relation)."""
    parts = [
        """, y AS (SELECT record_id, sex, country, year, age, gdp_per_capita,
                  ln(1 + rate) AS y FROM current_panel),
m AS (SELECT avg(y) AS mu, count(*) AS n FROM y),""",
        f"lams AS ({lam_source}),",
        "r0 AS (SELECT y.*, lams.lam, y.y - m.mu AS r FROM y, m, lams)",
    ]
    for i, k in enumerate(keys, start=1):
        parts.append(
            f""", e{i} AS (SELECT lam, {k} AS lvl, count(*) AS n, sum(r) / (count(*) + lam) AS b
            FROM r{i - 1} GROUP BY lam, {k}),
r{i} AS (SELECT r{i - 1}.* REPLACE (r - e{i}.b AS r) FROM r{i - 1}
         JOIN e{i} ON r{i - 1}.lam = e{i}.lam AND r{i - 1}.{k} = e{i}.lvl)"""
        )
    return "\n".join(parts) + "\n" + final


_EFFECT_ROWS = "\nUNION ALL\n".join(
    ["SELECT 0 AS step, 'mean' AS key_name, CAST(NULL AS VARCHAR) AS level, n, mu AS effect FROM m"]
    + [
        f"SELECT {i}, '{k}', CAST(lvl AS VARCHAR), n, b FROM e{i}"
        for i, k in enumerate(EFFECT_KEYS, start=1)
    ]
)

EFFECTS_FIT_SQL = with_cleaning(_effects_sql(EFFECT_KEYS, "SELECT 0.0 AS lam", _EFFECT_ROWS))
EFFECTS_PREDICT_SQL = with_cleaning(
    _effects_sql(
        EFFECT_KEYS,
        "SELECT 0.0 AS lam",
        f"SELECT record_id, y AS rate_log, y - r AS prediction FROM r{len(EFFECT_KEYS)}",
    )
)
_SWEEP = f"SELECT lam AS lambda, sqrt(avg(r * r)) AS rmse FROM r{len(EFFECT_KEYS)} GROUP BY lam"
_GRID = "SELECT CAST(x AS DOUBLE) / 2 AS lam FROM range(0, 31) t(x)"
LAMBDA_SWEEP_SQL = with_cleaning(_effects_sql(EFFECT_KEYS, _GRID, _SWEEP))
BEST_LAMBDA_SQL = with_cleaning(
    _effects_sql(
        EFFECT_KEYS,
        _GRID,
        f", sweep AS ({_SWEEP})\nSELECT \"lambda\", rmse FROM sweep ORDER BY rmse, \"lambda\" LIMIT 1",
    )
)
SHRUNKEN_EFFECTS_SQL = with_cleaning(
    _effects_sql(
        ("country",),
        "SELECT 0.0 AS lam",
        "SELECT 'country' AS key_name, CAST(lvl AS VARCHAR) AS level, n, b AS effect FROM e1",
    )
)

DESIGN_MATRIX_SQL = with_cleaning(
    """, firsts AS (SELECT min(continent) AS c0, min(country) AS c1, min(sex) AS c2 FROM current_panel)
SELECT record_id, 'intercept' AS term, 1.0 AS value FROM current_panel
UNION ALL SELECT record_id, 'population', CAST(population AS DOUBLE) FROM current_panel
UNION ALL SELECT record_id, 'year', CAST(year AS DOUBLE) FROM current_panel
UNION ALL SELECT record_id, 'gdp_per_capita', CAST(gdp_per_capita AS DOUBLE) FROM current_panel
UNION ALL SELECT record_id, 'continent=' || continent, 1.0 FROM current_panel, firsts WHERE continent <> c0
UNION ALL SELECT record_id, 'country=' || country, 1.0 FROM current_panel, firsts WHERE country <> c1
UNION ALL SELECT record_id, 'sex=' || sex, 1.0 FROM current_panel, firsts WHERE sex <> c2
UNION ALL SELECT record_id, 'age=' || age, 1.0 FROM current_panel WHERE age <> '"""
    + AGE_BANDS[0]
    + "'"
)

TARGET_ORDER_ENCODING_SQL = with_cleaning(
    _split_sql("current_panel", "split")
    + """, train AS (SELECT *, ln(1 + rate) AS rate_log FROM split WHERE NOT is_test),
long AS (
  SELECT 'continent' AS predictor, continent AS level, rate_log FROM train
  UNION ALL SELECT 'country', country, rate_log FROM train
  UNION ALL SELECT 'sex', sex, rate_log FROM train
  UNION ALL SELECT 'age', age, rate_log FROM train)
SELECT predictor, level, count(*) AS rows, avg(rate_log) AS mean_rate_log,
       row_number() OVER (PARTITION BY predictor ORDER BY avg(rate_log), level) AS level_order
FROM long GROUP BY predictor, level"""
)
