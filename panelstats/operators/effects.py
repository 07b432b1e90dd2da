"""Penalised additive effects: a global mean, then one shrunken effect per level of each key.

Fitting is one ordered pass over the keys: with residual r = y - mu, each key's effect for a
level is sum(r) / (n + lambda) over that level's rows, and the effect is subtracted from r
before the next key. It is not ridge regression: the result depends on the key order.

Scale: the residual of a row depends only on its combination of key levels, so the fact rows
are first reduced to one row per combination with (n, sum y, sum y^2). All steps, and all
penalties of a sweep at once (lambda is a column), then run on that combination table, whose
size is bounded by the key levels and not by the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import BROADCAST_MAX_ROWS, join_null_safe, join_small, materialize


def key_combinations(df: DataFrame, keys: Sequence[str], y: str) -> DataFrame:
    """One row per distinct combination of ``keys`` with n, sum(y) and sum(y^2)."""
    distinct_keys = list(dict.fromkeys(keys))
    return df.groupBy(*distinct_keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col(y)).alias("_sy"),
        F.sum(F.col(y) * F.col(y)).alias("_syy"),
    )


def fit_on_combinations(
    combos: DataFrame, keys: Sequence[str], lambdas: Sequence[float], within: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Fit for every lambda at once, and separately for each value of the ``within`` columns.

    Returns (effects, fitted): effects has lambda, step, key_name, level, n, effect (step 0 is
    the mean); fitted is the combination table with lambda and ``_pred``.

    The running state is written after every step, so each step's plan starts from a table
    and does not double with the number of keys. A step's level table is no larger than the
    combination table, so when the combinations fit the broadcast bound it is broadcast and
    recomputed from the written state where needed; otherwise it is written too.
    """
    spark = combos.sparkSession
    grid = spark.createDataFrame([(float(v),) for v in lambdas], "lambda double")
    combos = materialize(combos, "effects_combinations")
    small = combos.count() * len(lambdas) <= BROADCAST_MAX_ROWS
    within = list(within)
    totals = combos.groupBy(*within).agg(F.sum("_n").alias("_total"), F.sum("_sy").alias("_sum"))
    mu = totals.select(
        *within, F.col("_total").alias("n"), (F.col("_sum") / F.col("_total")).alias("mu")
    )
    state = combos.crossJoin(F.broadcast(grid))
    means = F.broadcast(mu.drop("n"))
    state = state.join(means, within) if within else state.crossJoin(means)
    state = materialize(state.withColumn("_pred", F.col("mu")).drop("mu"), "effects_state")
    effects = mu.crossJoin(grid).select(
        "lambda",
        *within,
        F.lit(0).alias("step"),
        F.lit("mean").alias("key_name"),
        F.lit(None).cast("string").alias("level"),
        F.col("n").cast("bigint").alias("n"),
        F.col("mu").alias("effect"),
    )
    steps = [effects]
    for step, key in enumerate(keys, start=1):
        level = F.col(key).cast("string")
        per_level = state.groupBy("lambda", *within, key).agg(
            F.sum("_n").alias("_ln"),
            F.sum(F.col("_sy") - F.col("_n") * F.col("_pred")).alias("_lr"),
        )
        per_level = per_level.withColumn(
            "_effect", F.col("_lr") / (F.col("_ln") + F.col("lambda"))
        )
        if small:
            # Rebuilt from the written state wherever it is used; cheaper than writing it.
            lookup = F.broadcast(per_level.select("lambda", *within, key, "_effect"))
        else:
            per_level = materialize(per_level, f"effects_step{step}")
            lookup = per_level.select("lambda", *within, key, "_effect")
        steps.append(
            per_level.select(
                "lambda",
                *within,
                F.lit(step).alias("step"),
                F.lit(key).alias("key_name"),
                level.alias("level"),
                F.col("_ln").cast("bigint").alias("n"),
                F.col("_effect").alias("effect"),
            )
        )
        updated = join_null_safe(state, lookup, ["lambda", *within, key])
        state = materialize(
            updated.withColumn("_pred", F.col("_pred") + F.col("_effect")).drop("_effect"),
            "effects_state",
        )
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out, state


def sweep_rmse(fitted: DataFrame) -> DataFrame:
    """Root mean squared error per lambda from the fitted combination table."""
    sq = F.col("_syy") - 2 * F.col("_pred") * F.col("_sy") + F.col("_n") * F.col("_pred") ** 2
    return fitted.groupBy("lambda").agg(
        F.sqrt(F.greatest(F.lit(0.0), F.sum(sq) / F.sum("_n"))).alias("rmse")
    )


def score_combinations(
    combos: DataFrame, effects: DataFrame, keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Rows that took no part in the fit, as key combinations, with ``_pred`` for every lambda.

    ``effects`` is the written effects table of a fit. A level that it lacks adds 0. Combinations
    whose ``within`` values have no fit are left out."""
    within = list(within)
    means = F.broadcast(
        effects.where("step = 0").select("lambda", *within, F.col("effect").alias("_pred"))
    )
    out = combos.join(means, within) if within else combos.crossJoin(means)
    for step, key in enumerate(keys, start=1):
        found = effects.where(F.col("step") == step).select("lambda", *within, "level", "effect")
        out = join_null_safe(
            out.withColumn("level", F.col(key).cast("string")),
            found,
            ["lambda", *within, "level"],
            "left",
        )
        effect = F.coalesce(F.col("effect"), F.lit(0.0))
        out = out.withColumn("_pred", F.col("_pred") + effect).drop("level", "effect")
    return out


def predict_rows(
    df: DataFrame, fitted: DataFrame, keys: Sequence[str], lam: float
) -> DataFrame:
    """Per row of ``df``: the fitted prediction of its key combination at penalty ``lam``."""
    distinct_keys = list(dict.fromkeys(keys))
    preds = fitted.where(F.col("lambda") == float(lam)).select(
        *distinct_keys, F.col("_pred").alias("prediction")
    )
    return join_null_safe(df, preds, distinct_keys, "left")


def predict_from_effects(
    df: DataFrame, effects: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Score new rows with a fitted effects table (one lambda): mean plus each step's effect of
    the row's level, a level without an effect adding 0. NULL is a level like any other."""
    mu = effects.where(F.col("step") == 0).select(F.col("effect").alias("_mu"))
    out = df.crossJoin(F.broadcast(mu))
    pred = F.col("_mu")
    for step, key in enumerate(keys, start=1):
        e = effects.where(F.col("step") == step).select(
            F.col("level").alias(f"_lvl{step}"), F.col("effect").alias(f"_e{step}")
        )
        same = out[key].cast("string").eqNullSafe(e[f"_lvl{step}"])
        out = join_small(out, e, same, "left")
        pred = pred + F.coalesce(F.col(f"_e{step}"), F.lit(0.0))
    out = out.withColumn("prediction", pred)
    helpers = ["_mu"] + [c for s in range(1, len(keys) + 1) for c in (f"_lvl{s}", f"_e{s}")]
    return out.drop(*helpers)
