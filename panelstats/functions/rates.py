"""Rate arithmetic and target transforms, as JVM-side column expressions.

Counts are cast to double before multiplying, so large counts cannot overflow under ANSI mode,
and divisions by zero give NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PER = 100000  # rates are per 100,000 people


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def row_rate(cases: Column | str = "cases", population: Column | str = "population") -> Column:
    """cases * 100000 / population in double precision; NULL when population is 0."""
    return F.try_divide(_c(cases).cast("double") * PER, _c(population).cast("double"))


def pooled_rate(cases: Column | str = "cases", population: Column | str = "population") -> Column:
    """Aggregate: sum(cases) * 100000 / sum(population). Not the mean of row rates."""
    return F.try_divide(
        F.sum(_c(cases)).cast("double") * PER, F.sum(_c(population)).cast("double")
    )


def rate_to_count(rate: Column | str, population: Column | str = "population") -> Column:
    """Back from a rate per 100,000 to a count."""
    return _c(rate) * _c(population).cast("double") / PER


def log_target(rate: Column | str = "rate") -> Column:
    """ln(1 + rate), the model target; 0 where the rate is 0."""
    return F.log1p(_c(rate))


def from_log_target(pred: Column | str, inverse: str = "expm1") -> Column:
    """Back to the rate scale: exp(p) - 1 by default; ``inverse="exp"`` gives plain exp(p)."""
    if inverse == "exp":
        return F.exp(_c(pred))
    return F.expm1(_c(pred))
