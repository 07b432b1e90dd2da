"""Grouped measures of a panel: pooled rates, plain means, two-level aggregates.

All of them are ``groupBy().agg()`` with map-side partial aggregation, so a key that holds a
large share of the rows costs no more than any other: each task reduces its rows before the
shuffle. Putting a group measure back on every row is done by aggregating and joining the
(small) result back, never by a window over fact rows partitioned by a few hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rates import pooled_rate
from ..session import join_small, materialize


def pooled_rates(
    df: DataFrame,
    by: Sequence[str],
    cases: str = "cases",
    population: str = "population",
    rate: str = "rate",
) -> DataFrame:
    """Per group: summed cases and population and the pooled rate per 100,000."""
    return df.groupBy(*by).agg(
        F.sum(cases).alias(cases),
        F.sum(population).alias(population),
        pooled_rate(cases, population).alias(rate),
    )


def group_means(df: DataFrame, by: Sequence[str], cols: dict[str, str]) -> DataFrame:
    """Per group: the row count and the unweighted mean of each column (output name -> input)."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(src).alias(out) for out, src in cols.items()]
    )


def two_level(
    df: DataFrame,
    entity: Sequence[str],
    period: str,
    cases: str = "cases",
    population: str = "population",
) -> DataFrame:
    """Per (entity, period): mean cell population and pooled rate; then per entity: number of
    periods, the sum of the period mean populations and the mean of the period pooled rates."""
    per_period = df.groupBy(*entity, period).agg(
        F.avg(population).alias("period_mean_population"),
        pooled_rate(cases, population).alias("period_rate"),
    )
    return per_period.groupBy(*entity).agg(
        F.count(F.lit(1)).alias("periods"),
        F.sum("period_mean_population").alias("sum_mean_population"),
        F.avg("period_rate").alias("mean_period_rate"),
    )


def annotate(df: DataFrame, measures: DataFrame, by: Sequence[str]) -> DataFrame:
    """Put per-group measures on every row: aggregate first, then a size-checked join back.

    Rows with a NULL key get the measures of the NULL group. The measures are written once, so
    that checking their size doesn't compute them again."""
    names = {key: f"_group_{key}" for key in by}
    groups = materialize(measures, "measures").withColumnsRenamed(names)
    same = reduce(and_, (df[key].eqNullSafe(groups[name]) for key, name in names.items()))
    return join_small(df, groups, same, "left").drop(*names.values())
