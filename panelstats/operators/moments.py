"""Least squares from sums per combination of category levels.

A least-squares fit needs only counts and sums of products of its terms. Rows that share all their
category levels share their 0/1 terms, so one aggregation to a row per combination of levels (some
thousands for a panel, however many rows it has) keeps all that any fit on any group of
combinations needs. Fits without one country, up to one year or for several targets then cost no
further pass over the rows: the sums of groups are added and subtracted.

Numbers are centred and scaled before they are multiplied, which keeps the sums exact enough to be
subtracted. Terms that are combinations of others, such as the continent of a country, do no harm:
fitted values are unique, and the smallest coefficients that give them are taken.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import join_small

# Below this share of a term's own size, what other terms leave of it counts as nothing.
TOLERANCE = 1e-9


def inverse(matrix: np.ndarray) -> np.ndarray:
    """The inverse of a matrix of sums of products, generalised to dependent terms."""
    size = np.sqrt(np.diag(matrix).clip(0))
    size = np.where(size > 0, size, 1.0)
    values, vectors = np.linalg.eigh(matrix / np.outer(size, size))
    solid = values > TOLERANCE * max(values.max(initial=0.0), 1e-300)
    part = vectors[:, solid] / size[:, None]
    return (part / values[solid]) @ part.T


@dataclass
class CrossProducts:
    """Sums over some rows: of products of 0/1 terms, of these with numbers and of numbers."""

    rows: float
    levels: np.ndarray
    mixed: np.ndarray
    numbers: np.ndarray

    def __add__(self, other: CrossProducts) -> CrossProducts:
        return CrossProducts(*(getattr(self, f) + getattr(other, f) for f in _FIELDS))

    def __sub__(self, other: CrossProducts) -> CrossProducts:
        return CrossProducts(*(getattr(self, f) - getattr(other, f) for f in _FIELDS))

    def unexplained(self) -> np.ndarray:
        """Products of the numbers once the categories' part is taken off both."""
        return self.numbers - self.mixed.T @ inverse(self.levels) @ self.mixed

    def terms(self, k: int) -> np.ndarray:
        """Products of all terms: the 0/1 terms, then the first ``k`` numbers."""
        return np.block(
            [[self.levels, self.mixed[:, :k]], [self.mixed[:, :k].T, self.numbers[:k, :k]]]
        )

    def fit(self, k: int) -> np.ndarray:
        """Coefficients of all terms, a column for every number after the first ``k``."""
        left = self.unexplained()
        alone = np.diag(left)[:k] > TOLERANCE * np.diag(self.numbers)[:k]
        slopes = np.zeros((k, len(left) - k))
        slopes[alone] = inverse(left[:k, :k][np.ix_(alone, alone)]) @ left[:k, k:][alone]
        effects = inverse(self.levels) @ (self.mixed[:, k:] - self.mixed[:, :k] @ slopes)
        return np.vstack([effects, slopes])

    def squares(self, coefficients: np.ndarray) -> np.ndarray:
        """Sums of squared residuals of these rows, one per target."""
        k = len(coefficients) - len(self.levels)
        towards = np.vstack([self.mixed[:, k:], self.numbers[:k, k:]])
        explained = (coefficients * (2 * towards - self.terms(k) @ coefficients)).sum(axis=0)
        return (np.diag(self.numbers)[k:] - explained).clip(0)


_FIELDS = ("rows", "levels", "mixed", "numbers")


class Moments:
    """The sums of a table, collected per combination of ``by`` values and category levels."""

    def __init__(self, rows: DataFrame, numeric, targets, categorical, by=()):
        self.numeric, self.targets = list(numeric), list(targets)
        self.categorical, self.by = list(categorical), list(by)
        names = self.numeric + self.targets
        complete = rows.dropna(subset=[*names, *self.categorical])
        spread = complete.agg(*[f(F.col(c)) for f in (F.avg, F.stddev_pop) for c in names]).first()
        numbers = np.array([x or 0.0 for x in spread], float).reshape(2, len(names))
        self.centre, self.scale = numbers[0], np.where(numbers[1] > 0, numbers[1], 1.0)
        z = [
            (F.col(c).cast("double") - F.lit(float(m))) / F.lit(float(s))
            for c, m, s in zip(names, self.centre, self.scale)
        ]
        k = len(self.numeric)
        pairs = [(i, j) for i in range(len(z)) for j in range(i + 1) if j < k or i == j]
        keys = list(dict.fromkeys([*self.by, *self.categorical]))
        table = (
            complete.groupBy(*keys)
            .agg(
                F.count(F.lit(1)).alias("_n"),
                *[F.sum(x).alias(f"_s{i}") for i, x in enumerate(z)],
                *[F.sum(z[i] * z[j]).alias(f"_p{i}_{j}") for i, j in pairs],
            )
            .toArrow()
        )
        self.keys = {c: np.array(table[c].to_pylist(), object) for c in keys}
        self.n = table["_n"].to_numpy().astype(float)
        self.sums = np.column_stack([table[f"_s{i}"].to_numpy() for i in range(len(z))])
        self.products = np.zeros((len(self.n), len(z), len(z)))
        for i, j in pairs:
            self.products[:, i, j] = self.products[:, j, i] = table[f"_p{i}_{j}"].to_numpy()
        # The intercept, then a 0/1 term per level of each category.
        columns, self.level_columns = [np.ones(len(self.n))], {}
        for c in self.categorical:
            for level in sorted(set(self.keys[c])):
                self.level_columns[c, level] = len(columns)
                columns.append((self.keys[c] == level).astype(float))
        self.dummies = np.column_stack(columns)

    def of(self, chosen: np.ndarray) -> CrossProducts:
        """The sums over the combinations that a boolean array marks."""
        d, n = self.dummies[chosen], self.n[chosen]
        return CrossProducts(
            n.sum(), (d.T * n) @ d, d.T @ self.sums[chosen], self.products[chosen].sum(axis=0)
        )

    def all(self) -> CrossProducts:
        return self.of(np.ones(len(self.n), bool))

    def predictions(
        self, spark: SparkSession, fits: Sequence[tuple[CrossProducts, np.ndarray]]
    ) -> DataFrame:
        """How to score rows: a row per combination, for :func:`with_predictions`.

        ``fits`` pairs the sums of training rows with the combinations to score by that fit.
        Combinations with a level that the training rows lack are left out.
        """
        k, parts = len(self.numeric), []
        for products, chosen in fits:
            if not products.rows:
                continue
            coefficients = products.fit(k)
            seen = np.diag(products.levels) > 0.5
            known = chosen & ~(self.dummies[:, ~seen] > 0).any(axis=1)
            slopes = coefficients[-k:] / self.scale[:k, None] if k else np.zeros((0, 1))
            base = self.dummies[known] @ coefficients[: self.dummies.shape[1]]
            base = (base - self.centre[:k] @ slopes) * self.scale[k:] + self.centre[k:]
            slopes = slopes * self.scale[k:]
            part = {c: v[known].tolist() for c, v in self.keys.items()}
            for t, target in enumerate(self.targets):
                part[f"_base_{target}"] = base[:, t].tolist()
                for i, name in enumerate(self.numeric):
                    part[f"_slope_{target}_{name}"] = [float(slopes[i, t])] * int(known.sum())
            parts.append(part)
        if not parts:
            fields = [f"`{c}` {'int' if c in self.by else 'string'}" for c in self.keys]
            for target in self.targets:
                names = [f"_base_{target}", *(f"_slope_{target}_{x}" for x in self.numeric)]
                fields += [f"`{name}` double" for name in names]
            return spark.createDataFrame([], ", ".join(fields))
        merged = {c: [x for part in parts for x in part[c]] for c in parts[0]}
        return spark.createDataFrame(pa.table(merged))


def with_predictions(
    rows: DataFrame, moments: Moments, table: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Add ``fit_<target>`` to every row, NULL where the fit doesn't know one of its levels.

    Rows are matched with :meth:`Moments.predictions` on ``on``, by default on all its keys."""
    scored = join_small(rows, table, list(on or moments.keys), "left")
    for target in moments.targets:
        value = F.col(f"_base_{target}")
        for name in moments.numeric:
            value = value + F.col(f"_slope_{target}_{name}") * F.col(name)
        scored = scored.withColumn(f"fit_{target}", value)
    return scored.drop(*[c for c in table.columns if c.startswith(("_base_", "_slope_"))])
