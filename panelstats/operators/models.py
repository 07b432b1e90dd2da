"""Least squares and regression forests on panel rows, as saveable MLlib pipelines.

Design. Numeric predictors enter as they are; a categorical predictor enters as one 0/1
term per level except its baseline, held in a sparse one-hot vector. Levels are those of the training rows (a small,
bounded set collected from an aggregate, as ``StringIndexer`` does), and a row whose level
was not seen in training gets a NULL prediction. A category that another category determines
(continent by country) spans nothing new, so its columns are dropped before fitting; fitted
values are unchanged and the normal-equation solver stays well posed.

Everything after fitting is a ``PipelineModel`` (SQL transformers, assembler, estimator), so a
fitted model can be saved and used to score new rows on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Bucketizer,
    OneHotEncoder,
    OneHotEncoderModel,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .forest import ForestModel, grow_forest
from .moments import Moments


def sql_string(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class Design:
    numeric: list[str]
    categorical: list[str]
    levels: dict[str, list[str]]  # training levels per category, code-point order
    baselines: dict[str, str]
    dropped: list[str] = field(default_factory=list)  # categories determined by another
    # The fitted one-hot encoder; it depends only on the levels, so designs that share them
    # share it instead of scanning the rows to fit it again.
    encoder: OneHotEncoderModel | None = None

    def dummy_terms(self) -> list[tuple[str, str]]:
        """(category, level) of every non-baseline dummy that enters the fit."""
        return [
            (c, lvl)
            for c in self.categorical
            if c not in self.dropped
            for lvl in self.levels[c]
            if lvl != self.baselines[c]
        ]

    def feature_names(self) -> list[str]:
        return list(self.numeric) + [f"{c}={lvl}" for c, lvl in self.dummy_terms()]

    def seen_condition(self) -> str:
        parts = [
            f"CAST({c} AS STRING) IN ({', '.join(sql_string(v) for v in self.levels[c])})"
            for c in self.categorical
        ]
        parts += [f"{c} IS NOT NULL" for c in self.numeric]
        return " AND ".join(parts) if parts else "TRUE"

    def kept_categories(self) -> list[str]:
        return [c for c in self.categorical if c not in self.dropped]

    def index_sql(self) -> str:
        """Numeric terms as doubles and, per kept category, the position of the row's level
        among that category's dummies. The baseline takes the last position, which the one-hot
        encoding drops; so does an unseen level, whose prediction is NULL through ``_seen``."""
        cols = [f"coalesce(CAST({c} AS DOUBLE), 0D) AS `_x{i}`" for i, c in enumerate(self.numeric)]
        for c in self.kept_categories():
            dummies = [lvl for lvl in self.levels[c] if lvl != self.baselines[c]]
            last = float(len(dummies))
            if dummies:
                pairs = ", ".join(f"{sql_string(lvl)}, {float(j)}" for j, lvl in enumerate(dummies))
                expr = f"coalesce(try_element_at(map({pairs}), CAST({c} AS STRING)), {last})"
            else:
                expr = f"{last}"
            cols.append(f"CAST({expr} AS DOUBLE) AS `_i_{c}`")
        cols.append(f"({self.seen_condition()}) AS `_seen`")
        return f"SELECT *, {', '.join(cols)} FROM __THIS__"

    def helper_columns(self) -> list[str]:
        kept = self.kept_categories()
        return [
            "_seen",
            *[f"_x{i}" for i in range(len(self.numeric))],
            *[f"_i_{c}" for c in kept],
            *[f"_oh_{c}" for c in kept],
        ]


def determined_categories(
    df: DataFrame, categorical: Sequence[str], level_counts: dict[str, int] | None = None
) -> list[str]:
    """Categories whose level is a function of another kept category's level.

    One aggregate per candidate determining category checks all the others at once; a
    category can only be determined by one with at least as many levels."""
    counts = level_counts or {}
    determined: dict[str, set[str]] = {b: set() for b in categorical}
    for a in categorical:
        others = [b for b in categorical if b != a and counts.get(b, 0) <= counts.get(a, 1 << 62)]
        if not others:
            continue
        worst = (
            df.groupBy(a)
            .agg(*[F.count_distinct(F.col(b)).alias(b) for b in others])
            .agg(*[F.max(b).alias(b) for b in others])
            .first()
        )
        for b in others:
            if worst[b] is not None and worst[b] <= 1:
                determined[b].add(a)
    dropped: list[str] = []
    for b in categorical:
        # b adds nothing beyond a kept category that determines it
        if any(a not in dropped for a in determined[b]):
            dropped.append(b)
    return dropped


def build_design(
    train: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    baselines: dict[str, str] | None = None,
    drop_determined: bool = True,
) -> Design:
    """Collect training levels per category and choose baselines (first level by default)."""
    # All that follows depends on which levels occur together, so the rows are read once.
    if categorical:
        train = materialize(train.select(*categorical).distinct(), "level_combinations")
    levels: dict[str, list[str]] = {}
    for c in categorical:
        rows = train.select(F.col(c).cast("string").alias("v")).where(F.col("v").isNotNull())
        levels[c] = [r["v"] for r in rows.distinct().orderBy("v").collect()]
    chosen = {}
    for c in categorical:
        wanted = (baselines or {}).get(c)
        chosen[c] = wanted if wanted in levels[c] else (levels[c][0] if levels[c] else None)
    counts = {c: len(v) for c, v in levels.items()}
    dropped = determined_categories(train, categorical, counts) if drop_determined else []
    return Design(list(numeric), list(categorical), levels, chosen, dropped)


def encoder_stages(design: Design) -> list:
    """Level positions in SQL, then sparse one-hot vectors and one assembled feature vector.

    A handful of input columns keeps the stage inside whole-stage code generation, and the
    sparse rows keep the normal-equation pass proportional to the non-zero terms."""
    kept = design.kept_categories()
    stages: list = [SQLTransformer(statement=design.index_sql())]
    if kept and design.encoder is not None:
        stages.append(design.encoder)
    elif kept:
        stages.append(
            OneHotEncoder(
                inputCols=[f"_i_{c}" for c in kept],
                outputCols=[f"_oh_{c}" for c in kept],
                dropLast=True,
            )
        )
    inputs = [f"_x{i}" for i in range(len(design.numeric))] + [f"_oh_{c}" for c in kept]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="_features"))
    return stages


def _finish_stage(prediction_col: str, helpers: Sequence[str]) -> SQLTransformer:
    """Keeps the prediction of complete rows and drops the columns that only served it."""
    dropped = ", ".join(f"`{c}`" for c in ["_raw_pred", "_features", *helpers])
    return SQLTransformer(
        statement=(
            f"SELECT * EXCEPT ({dropped}), "
            f"CASE WHEN `_seen` THEN `_raw_pred` END AS `{prediction_col}` FROM __THIS__"
        )
    )


@dataclass
class FittedModel:
    pipeline: PipelineModel
    prediction_col: str
    design: Design | None = None

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the prediction column (NULL for rows with a level unseen in training or a missing number)."""
        return self.pipeline.transform(df)

    def save(self, path: str) -> None:
        """Keep the model; ``PipelineModel.load(path)`` scores rows as this one does."""
        self.pipeline.write().save(path)


def fit_ols(
    train: DataFrame,
    label: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    baselines: dict[str, str] | None = None,
    prediction_col: str = "prediction",
    like: Design | None = None,
    solver: str = "normal",
) -> FittedModel:
    """Least squares with an intercept, solved exactly through the normal equations.

    MLlib solves those for at most 4,096 terms and raises an error beyond. A caller with more
    can ask for the iterative ``l-bfgs`` solver, whose fit is approximate.

    ``like`` reuses the categorical levels, baselines and dropped categories of an earlier
    design on the same training rows instead of collecting them again."""
    if like is not None and list(like.categorical) == list(categorical):
        design = Design(
            list(numeric), list(categorical), like.levels, like.baselines, like.dropped, like.encoder
        )
    else:
        design = build_design(train, numeric, categorical, baselines)
    lr = LinearRegression(
        featuresCol="_features",
        labelCol=label,
        predictionCol="_raw_pred",
        solver=solver,
        regParam=0.0,
        fitIntercept=True,
    )
    finish = _finish_stage(prediction_col, design.helper_columns())
    pipe = Pipeline(stages=[*encoder_stages(design), lr, finish])
    fitted = pipe.fit(train.dropna(subset=[label, *numeric]))
    encoders = [st for st in fitted.stages if isinstance(st, OneHotEncoderModel)]
    if encoders:
        design.encoder = encoders[0]
        if like is not None and like.encoder is None and design.levels is like.levels:
            like.encoder = encoders[0]
    return FittedModel(fitted, prediction_col, design)


def ols_coefficients(model: FittedModel) -> dict[str, float]:
    lr = next(st for st in model.pipeline.stages if isinstance(st, LinearRegressionModel))
    names = model.design.feature_names() if model.design else []
    out = {n: float(c) for n, c in zip(names, lr.coefficients.toArray())}
    out["intercept"] = float(lr.intercept)
    return out


@dataclass
class PartialFit:
    """Least squares seen through its numeric terms."""

    rows: int
    coefficients: dict[str, float | None]  # None where the data don't determine one
    rmse: float | None  # None without rows


def fit_numeric_terms(
    train: DataFrame,
    label: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    tol: float = 1e-9,
) -> PartialFit:
    """Coefficients of the numeric terms and RMSE of least squares on all terms.

    What the categories leave unexplained of the label and of each numeric term holds all that
    is needed (Frisch, Waugh and Lovell): one small matrix of products of these residuals gives
    the coefficients, the RMSE and the terms that are combinations of others. It comes from one
    pass over the rows, see :mod:`.moments`. Rows with a missing value are left out."""
    moments = Moments(train, numeric, [label], categorical)
    total = moments.all()
    n, k = int(total.rows), len(numeric) + 1
    spread, products = np.diag(total.numbers), total.unexplained()
    free = [i for i in range(k - 1) if spread[i] and products[i, i] > tol * spread[i]]
    scale = np.sqrt(np.diag(products)[free])
    correlation = products[np.ix_(free, free)] / np.outer(scale, scale)
    towards = products[free, -1] / scale
    values, vectors = np.linalg.eigh(correlation) if free else (np.zeros(0), np.zeros((0, 0)))
    solid = values > tol
    solved = vectors[:, solid] @ ((vectors[:, solid].T @ towards) / values[solid])
    tied = (np.abs(vectors[:, ~solid]) > 1e-4).any(axis=1)
    unit = moments.scale[-1] / moments.scale[:-1]
    found = {
        numeric[i]: float(solved[j] / scale[j] * unit[i]) for j, i in enumerate(free) if not tied[j]
    }
    unexplained = max(0.0, products[-1, -1] - solved @ towards)
    rmse = float(np.sqrt(unexplained / n) * moments.scale[-1]) if n else None
    return PartialFit(n, {x: found.get(x) for x in numeric}, rmse)


def target_order(train: DataFrame, predictors: Sequence[str], label: str) -> DataFrame:
    """Per predictor and training level: rows, mean label and level_order (ascending mean, ties
    by level in code-point order)."""
    long = train.select(
        label, *[F.col(p).cast("string").alias(p) for p in predictors]
    ).unpivot([label], list(predictors), "predictor", "level")
    means = long.where(F.col("level").isNotNull()).groupBy("predictor", "level").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(label).alias("mean_rate_log")
    )
    w = Window.partitionBy("predictor").orderBy("mean_rate_log", "level")
    return means.withColumn("level_order", F.row_number().over(w))


def order_encoder_sql(orders: list, global_mean: float, predictors: Sequence[str]) -> str:
    """SQL mapping each predictor's level to its order; unseen levels take the order of the
    level whose mean is nearest the global training mean."""
    by_pred: dict[str, list] = {}
    for r in orders:
        by_pred.setdefault(r["predictor"], []).append(r)
    cols = []
    for p in predictors:
        rows = by_pred.get(p, [])
        default = min(rows, key=lambda r: (abs(r["mean_rate_log"] - global_mean), r["level_order"]))
        pairs = ", ".join(f"{sql_string(r['level'])}, {int(r['level_order'])}" for r in rows)
        cols.append(
            f"CAST(coalesce(try_element_at(map({pairs}), CAST({p} AS STRING)), "
            f"{int(default['level_order'])}) AS DOUBLE) AS `_o_{p}`"
        )
    return f"SELECT *, {', '.join(cols)} FROM __THIS__"


def interval_starts(rows: DataFrame, column: str, most: int) -> list[float]:
    """Where the intervals of a number begin, apart from the first: halfway between its values or,
    if it has more than ``most``, at quantiles."""
    values = rows.select(F.col(column).cast("double")).distinct().limit(most + 1).collect()
    if len(values) <= most:
        values = sorted(v for (v,) in values)
        return [(a + b) / 2 for a, b in zip(values, values[1:])]
    return sorted(set(rows.approxQuantile(column, [i / most for i in range(1, most)], 0.001)))


def fit_forest(
    train: DataFrame,
    label: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    feature_order: Sequence[str],
    num_trees: int = 500,
    features_per_split: int = 2,
    max_depth: int = 10,
    seed: int = 1,
    prediction_col: str = "prediction",
    trees_per_fit: int = 50,
) -> tuple[FittedModel, DataFrame]:
    """Regression forest on numeric predictors and target-ordered categories.

    Numbers are cut into as many intervals as the largest category has levels, 32 at least. The
    forest has parts of up to ``trees_per_fit`` trees with a seed of their own, and the prediction
    is the mean over all trees. See :mod:`.forest`.

    Returns the model and the order table it used."""
    orders_df = target_order(train, categorical, label)
    orders = orders_df.collect()
    global_mean = train.agg(F.avg(label)).first()[0]
    cols = [f"_o_{c}" if c in categorical else f"_b_{c}" for c in feature_order]
    num_sql = ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0D) AS `_n_{c}`" for c in numeric)
    present = " AND ".join(f"{c} IS NOT NULL" for c in numeric) or "TRUE"
    most_levels = max([sum(1 for r in orders if r["predictor"] == c) for c in categorical] or [0])
    complete = train.dropna(subset=[label, *numeric])
    starts = [interval_starts(complete, c, max(32, most_levels)) for c in numeric]
    fits = -(-num_trees // trees_per_fit)
    sizes = [num_trees // fits + (i < num_trees % fits) for i in range(fits)]
    encoders = [
        SQLTransformer(statement=order_encoder_sql(orders, global_mean, categorical)),
        SQLTransformer(statement=f"SELECT *, {num_sql}, {present} AS `_seen` FROM __THIS__"),
        # A number without variation has one interval, cut anywhere.
        Bucketizer(
            splitsArray=[[-math.inf, *(x or [0.0]), math.inf] for x in starts],
            inputCols=[f"_n_{c}" for c in numeric],
            outputCols=[f"_b_{c}" for c in numeric],
            handleInvalid="keep",
        ),
    ]
    encoded = PipelineModel(encoders).transform(complete)
    forest = ForestModel(inputCols=cols, outputCol="_features", sizes=sizes)
    forest.trees = grow_forest(encoded, label, cols, sizes, features_per_split, max_depth, seed)
    helpers = ["_seen", *cols, *[f"_n_{c}" for c in numeric]]
    finish = [
        SQLTransformer(statement="SELECT *, element_at(`_features`, -1) AS `_raw_pred` FROM __THIS__"),
        _finish_stage(prediction_col, helpers),
    ]
    return FittedModel(PipelineModel([*encoders, forest, *finish]), prediction_col), orders_df


def predictions_by_size(model: FittedModel, rows: DataFrame) -> tuple[DataFrame, dict[int, str]]:
    """Score rows with the first part of a forest, the first two parts, and so on.

    Returns the rows and the prediction column of each number of trees. The sizes share their
    trees, so one forest gives all of them."""
    *stages, _, _ = model.pipeline.stages
    scored, trees, columns = PipelineModel(stages).transform(rows), 0, {}
    for i, size in enumerate(stages[-1].getOrDefault("sizes")):
        trees += size
        columns[trees] = f"trees_{trees}"
        scored = scored.withColumn(columns[trees], F.col("_features")[i])
    return scored, columns
