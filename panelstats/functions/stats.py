"""Statistical helper expressions evaluated inside Spark plans."""

from __future__ import annotations

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F


# Up to this many degrees of freedom quantiles come from the exact distribution.
EXACT_DEGREES = 30


def _inside(t: float, nu: int) -> float:
    """The probability that Student's t with ``nu`` whole degrees of freedom lies in [-t, t]."""
    angle = math.atan(t / math.sqrt(nu))
    cos, sin = math.cos(angle), math.sin(angle)
    odd = nu % 2
    term, total = (cos if odd else 1.0), 0.0
    for k in range(1 + odd, nu, 2):
        total += term
        term *= cos * cos * k / (k + 1)
    return 2 / math.pi * (angle + sin * total) if odd else sin * total


@cache
def _exact_quantile(nu: int, p: float) -> float:
    low, high = 0.0, 1e4
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _inside(middle, nu) < 2 * p - 1 else (low, middle)
    return low


def t_quantile(df_col: Column | str, p: float = 0.975) -> Column:
    """Quantile ``p`` (at least 0.5) of Student's t with ``df_col`` degrees of freedom.

    Exact up to 30 degrees of freedom, then by the Cornish-Fisher expansion around the normal
    quantile, which is right to nine digits there. NULL below one degree of freedom.
    """
    nu = (F.col(df_col) if isinstance(df_col, str) else df_col).cast("double")
    exact = F.array(*(F.lit(_exact_quantile(n, p)) for n in range(1, EXACT_DEGREES + 1)))
    return F.when(nu < 1, F.lit(None).cast("double")).when(
        nu <= EXACT_DEGREES, F.get(exact, nu.cast("int") - 1)
    ).otherwise(_expansion(nu, p))


def _expansion(nu, p: float):
    x = NormalDist().inv_cdf(p)
    g1 = (x**3 + x) / 4
    g2 = (5 * x**5 + 16 * x**3 + 3 * x) / 96
    g3 = (3 * x**7 + 19 * x**5 + 17 * x**3 - 15 * x) / 384
    g4 = (79 * x**9 + 776 * x**7 + 1482 * x**5 - 1920 * x**3 - 945 * x) / 92160
    return x + g1 / nu + g2 / (nu * nu) + g3 / (nu * nu * nu) + g4 / (nu * nu * nu * nu)


def t_quantile_value(nu: int, p: float = 0.975) -> float | None:
    """The same quantile as a plain number."""
    if nu < 1:
        return None
    return _exact_quantile(nu, p) if nu <= EXACT_DEGREES else _expansion(nu, p)
