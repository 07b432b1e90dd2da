"""Panel rules: which rows are fit for analysis, and the first rule each other row breaks.

Rules, in the order they are checked (the reason names the first one broken):

1. ``unknown_country``        the country text resolves to no country, or to several
2. ``bad_year``               year missing or outside the panel's span
3. ``bad_sex``                not male or female after trimming and lower-casing
4. ``bad_age``                not one of the six age bands after trimming, ignoring case
5. ``missing_count``          cases or population missing
6. ``negative_count``         cases or population below 0
7. ``zero_population``        population is 0
8. ``cases_exceed_population``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import lower_trim

# The six age bands, youngest first; their position is the band order used everywhere.
AGE_BANDS = ("5-14 years", "15-24 years", "25-34 years", "35-54 years", "55-74 years", "75+ years")
# Unmatched age texts sort after every band.
UNMATCHED_BAND_ORDER = len(AGE_BANDS) + 1
SEXES = ("male", "female")
FIRST_YEAR, LAST_YEAR = 1985, 2016

RULES = (
    "unknown_country",
    "bad_year",
    "bad_sex",
    "bad_age",
    "missing_count",
    "negative_count",
    "zero_population",
    "cases_exceed_population",
)


def _band_map() -> Column:
    pairs = []
    for label in AGE_BANDS:
        pairs += [F.lit(label.lower()), F.lit(label)]
    return F.create_map(*pairs)


def _order_map() -> Column:
    pairs = []
    for i, label in enumerate(AGE_BANDS, start=1):
        pairs += [F.lit(label), F.lit(i)]
    return F.create_map(*pairs)


def age_band(col: Column | str = "age") -> Column:
    """The band label as written in :data:`AGE_BANDS`, or NULL when the text matches none."""
    c = F.col(col) if isinstance(col, str) else col
    # Nearly all texts are labels already, which spares them the slow trimming.
    return F.when(c.isin(*AGE_BANDS), c).otherwise(F.try_element_at(_band_map(), lower_trim(c)))


def band_order(band: Column | str) -> Column:
    """1..6 for the six band labels, 7 for anything else (NULL included)."""
    c = F.col(band) if isinstance(band, str) else band
    return F.coalesce(F.try_element_at(_order_map(), c), F.lit(UNMATCHED_BAND_ORDER))


def normalized_sex(col: Column | str = "sex") -> Column:
    """male / female, or NULL when the trimmed, lower-cased text is neither."""
    c = F.col(col) if isinstance(col, str) else col
    s = lower_trim(c)
    return F.when(c.isin(*SEXES), c).when(s.isin(*SEXES), s)


def first_broken_rule(
    code: str = "country_code",
    year: str = "year",
    sex_norm: str = "sex_norm",
    age_norm: str = "age_norm",
    cases: str = "cases",
    population: str = "population",
) -> Column:
    """The reason of the first rule broken, NULL for a valid row."""
    y, n, d = F.col(year), F.col(cases), F.col(population)
    return (
        F.when(F.col(code).isNull(), F.lit("unknown_country"))
        .when(y.isNull() | (y < FIRST_YEAR) | (y > LAST_YEAR), F.lit("bad_year"))
        .when(F.col(sex_norm).isNull(), F.lit("bad_sex"))
        .when(F.col(age_norm).isNull(), F.lit("bad_age"))
        .when(n.isNull() | d.isNull(), F.lit("missing_count"))
        .when((n < 0) | (d < 0), F.lit("negative_count"))
        .when(d == 0, F.lit("zero_population"))
        .when(n > d, F.lit("cases_exceed_population"))
    )


def with_rule_check(df: DataFrame) -> DataFrame:
    """Add sex_norm, age_norm and reason to rows that already carry country_code."""
    return (
        df.withColumn("sex_norm", normalized_sex("sex"))
        .withColumn("age_norm", age_band("age"))
        .withColumn("reason", first_broken_rule())
    )
