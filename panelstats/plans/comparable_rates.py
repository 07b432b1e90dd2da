"""Rates made comparable: adjusted for age, for missing reports and for chance, and their trends.

A plain pooled rate mixes what is of interest with who lives in a country, which areas reported in
a year and, for small areas, with luck. Each analysis here takes one of these out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.rates import PER, pooled_rate, row_rate
from ..session import materialize
from .cleaning import current_panel, with_cleaning

_SERIES = ("country_code", "area", "sex", "age")


def age_standardised_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates per country, year and sex as if all had the age structure of the whole panel.

    A group that lacks an age band which the panel has gets NULL: its other bands can't stand in.
    """
    panel = current_panel(spark, tables_dir)
    group = ["country_code", "year", "sex", "country"]
    bands = panel.groupBy(*group, "age").agg(
        F.sum("cases").alias("cases"), F.sum("population").alias("population")
    )
    bands = materialize(bands, "age_bands")
    # A row per age band.
    standard = bands.groupBy("age").agg(F.sum("population").cast("double").alias("people"))
    whole = standard.agg(F.sum("people").alias("all_people"), F.count("*").alias("all_bands"))
    weighted = standard.crossJoin(F.broadcast(whole)).select(
        "age", (F.col("people") / F.col("all_people")).alias("weight"), "all_bands"
    )
    adjusted = F.sum(F.col("weight") * row_rate())
    return (
        bands.join(F.broadcast(weighted), "age")
        .groupBy(*group)
        .agg(
            F.count("*").alias("bands"),
            pooled_rate().alias("rate"),
            F.when(F.count("*") == F.max("all_bands"), adjusted).alias("standardised_rate"),
        )
        .select("country_code", "year", "sex", "country", "bands", "rate", "standardised_rate")
    )


def matched_rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly trend over those areas, sexes and age bands that reported in both years.

    ``chained_index`` starts at 100 and moves by the change of the matched series only, so a year
    in which few areas report doesn't bend it."""
    panel = current_panel(spark, tables_dir).select(*_SERIES, "year", "cases", "population")
    history = Window.partitionBy(*_SERIES).orderBy("year")
    earlier = {c: F.lag(c).over(history).alias(f"old_{c}") for c in ("year", "cases", "population")}
    paired = panel.select("year", "cases", "population", *earlier.values())
    matched = F.col("old_year") == F.col("year") - 1

    def rate_of_matched(cases: str, population: str):
        return pooled_rate(F.when(matched, F.col(cases)), F.when(matched, F.col(population)))

    yearly = paired.groupBy("year").agg(
        pooled_rate().alias("rate"),
        F.count_if(matched).alias("matched"),
        rate_of_matched("old_cases", "old_population").alias("rate_previous"),
        rate_of_matched("cases", "population").alias("rate_current"),
    )
    # From here on there is a row per year. A year that can't be linked ends the chain for good.
    years = Window.orderBy("year")
    change = F.try_divide("rate_current", "rate_previous")
    first = F.row_number().over(years) == 1
    factors = F.collect_list(F.when(first, F.lit(1.0)).otherwise(F.coalesce("change", F.lit(-1.0))))
    linked = yearly.withColumn("change", change).withColumn("factors", factors.over(years))
    index = F.aggregate("factors", F.lit(100.0), lambda x, y: x * y)
    unbroken = F.forall("factors", lambda x: x >= 0)
    return linked.select(
        "year", "rate", "matched", "rate_previous", "rate_current",
        F.when(unbroken, index).alias("chained_index"),
    )


def smoothed_area_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates of all areas, drawn towards their country's rate the more, the fewer people they have.

    The weight of an area's own rate is the share of its variance that chance doesn't explain."""
    panel = current_panel(spark, tables_dir)
    areas = panel.groupBy("country_code", "area").agg(
        F.sum("cases").alias("cases"), F.sum("population").alias("population")
    )
    areas = materialize(areas, "areas")
    n, r = F.col("population").cast("double"), F.col("cases") / F.col("population")
    means = areas.groupBy("country_code").agg(
        (F.sum("cases") / F.sum("population")).alias("m"), F.avg(n).alias("mean_n")
    )
    # One row per country.
    around = areas.join(F.broadcast(means), "country_code")
    beyond = around.groupBy("country_code", "m", "mean_n").agg(
        (F.sum(n * (r - F.col("m")) ** 2) / F.sum(n)).alias("v")
    )
    a = F.greatest(F.lit(0.0), F.col("v") - F.col("m") / F.col("mean_n"))
    spread = beyond.select("country_code", "m", a.alias("a"))
    weight = F.when(F.col("a") > 0, F.col("a") / (F.col("a") + F.col("m") / n)).otherwise(0.0)
    smoothed = PER * (F.col("m") + F.col("weight") * (r - F.col("m")))
    return (
        areas.join(F.broadcast(spread), "country_code")
        .withColumn("weight", weight)
        .select(
            "country_code", "area", "cases", "population", row_rate().alias("rate"), "weight",
            smoothed.alias("smoothed_rate"),
        )
    )


def turning_points(series: DataFrame, by: list[str]) -> DataFrame:
    """Where each series of yearly ``rate`` bends: the best fit of two joined straight lines.

    Every year with two earlier and two later ones is tried. Both lines' slopes come from sums
    over the series, a row per series and year tried."""
    points = F.sort_array(F.collect_list(F.struct(F.col("year").cast("double").alias("year"), "rate")))
    whole = series.groupBy(*by).agg(
        F.count("*").alias("years"), points.alias("points"),
        F.regr_sxx("rate", "year").alias("sxx"), F.regr_sxy("rate", "year").alias("sxy"),
        F.regr_syy("rate", "year").alias("syy"), F.avg("rate").alias("level"),
    )
    straight = F.col("syy") - F.col("sxy") ** 2 / F.col("sxx")
    # What rounding leaves of an exact line is no bend.
    bends = (F.col("years") >= 5) & (
        F.col("straight") > 1e-20 * F.col("years") * F.col("level") ** 2 + 1e-12 * F.col("syy")
    )
    whole = whole.withColumn("straight", F.when(F.col("years") >= 5, straight))
    whole = whole.withColumn("_series", F.monotonically_increasing_id())
    whole = materialize(whole, "series")
    tried = F.slice("points", 3, F.greatest(F.lit(0), F.size("points") - 4))
    pairs = (
        whole.where(bends)
        .select("_series", "points", "straight", F.explode(tried).alias("turn"))
        .select("_series", "straight", F.col("turn.year").alias("k"), F.inline("points"))
        .withColumn("x", F.col("year") - F.col("k"))
        .withColumn("h", F.greatest(F.lit(0.0), F.col("x")))
    )
    products = {
        a + b: F.covar_pop(a, b).alias(a + b)
        for a, b in (("x", "x"), ("x", "h"), ("h", "h"), ("x", "rate"), ("h", "rate"), ("rate", "rate"))
    }
    sums = pairs.groupBy("_series", "straight", "k").agg(F.count("*").alias("n"), *products.values())
    c = F.expr("(xx * hrate - xh * xrate) / (xx * hh - xh * xh)")
    fitted = (
        sums.withColumn("c", c)
        .withColumn("b", F.expr("(xrate - c * xh) / xx"))
        .withColumn("left", F.expr("greatest(0D, n * (raterate - b * xrate - c * hrate))"))
    )
    # Equal errors differ in their last digits.
    error = F.round(F.col("left") / F.col("straight"), 10)
    best = fitted.groupBy("_series").agg(
        F.min(F.struct(error.alias("error"), "k", "b", "c", "left", "straight")).alias("best")
    )
    return whole.join(best, "_series", "left").select(
        *by, "years",
        F.col("best.k").cast("int").alias("turning_year"),
        F.col("best.b").alias("slope_before"),
        (F.col("best.b") + F.col("best.c")).alias("slope_after"),
        (1 - F.col("best.left") / F.col("best.straight")).alias("gain"),
    )


def trend_turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year in which each country's trend turned, and the trend of all countries together."""
    panel = current_panel(spark, tables_dir)
    per_country = panel.groupBy("country_code", "country", "year").agg(pooled_rate().alias("rate"))
    overall = panel.groupBy("year").agg(pooled_rate().alias("rate"))
    nobody = F.lit(None).cast("string")
    overall = overall.select(nobody.alias("country_code"), nobody.alias("country"), "year", "rate")
    return turning_points(per_country.unionByName(overall), ["country_code", "country"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

AGE_STANDARDISED_RATES_SQL = with_cleaning(
    f""", standard AS (
  SELECT age, CAST(sum(population) AS DOUBLE) / (SELECT sum(population) FROM current_panel) AS w
  FROM current_panel GROUP BY age),
bands AS (
  SELECT country_code, year, sex, country, age,
         CAST(sum(cases) AS DOUBLE) * {PER} / CAST(sum(population) AS DOUBLE) AS r
  FROM current_panel GROUP BY ALL),
adjusted AS (
  SELECT country_code, year, sex, count(*) AS bands,
         CASE WHEN count(*) = (SELECT count(*) FROM standard) THEN sum(w * r) END AS s
  FROM bands JOIN standard USING (age) GROUP BY ALL)
SELECT country_code, year, sex, min(country) AS country, any_value(bands) AS bands,
       CAST(sum(cases) AS DOUBLE) * {PER} / CAST(sum(population) AS DOUBLE) AS rate,
       any_value(s) AS standardised_rate
FROM current_panel JOIN adjusted USING (country_code, year, sex)
GROUP BY country_code, year, sex"""
)

SMOOTHED_AREA_RATES_SQL = with_cleaning(
    f""", areas AS (
  SELECT country_code, area, CAST(sum(cases) AS BIGINT) AS cases,
         CAST(sum(population) AS BIGINT) AS population
  FROM current_panel GROUP BY ALL),
means AS (
  SELECT country_code, sum(cases) / sum(population) AS m, avg(population) AS mean_n
  FROM areas GROUP BY country_code),
spread AS (
  SELECT country_code, m, greatest(0, sum(population * (cases / population - m) ** 2)
         / sum(population) - m / any_value(mean_n)) AS a
  FROM areas JOIN means USING (country_code) GROUP BY country_code, m),
weighted AS (
  SELECT *, CASE WHEN a > 0 THEN a / (a + m / population) ELSE 0.0 END AS weight
  FROM areas JOIN spread USING (country_code))
SELECT country_code, area, cases, population,
       CAST(cases AS DOUBLE) * {PER} / population AS rate, weight,
       {PER} * (m + weight * (cases / population - m)) AS smoothed_rate
FROM weighted"""
)

MATCHED_RATE_TREND_SQL = with_cleaning(
    f""", pairs AS (
  SELECT b.year, count(*) AS matched,
         CAST(sum(a.cases) AS DOUBLE) * {PER} / sum(a.population) AS rate_previous,
         CAST(sum(b.cases) AS DOUBLE) * {PER} / sum(b.population) AS rate_current
  FROM current_panel a JOIN current_panel b
    ON a.country_code = b.country_code AND a.area IS NOT DISTINCT FROM b.area
   AND a.sex = b.sex AND a.age = b.age AND a.year + 1 = b.year
  GROUP BY b.year),
yearly AS (
  SELECT year, CAST(sum(cases) AS DOUBLE) * {PER} / sum(population) AS rate
  FROM current_panel GROUP BY year),
linked AS (
  SELECT year, rate, coalesce(matched, 0) AS matched, rate_previous, rate_current,
         CASE WHEN year = (SELECT min(year) FROM yearly) THEN 1.0
              WHEN rate_previous > 0 THEN rate_current / rate_previous END AS change
  FROM yearly LEFT JOIN pairs USING (year))
SELECT year, rate, matched, rate_previous, rate_current,
       CASE WHEN count(*) OVER so_far = count(change) OVER so_far
            THEN 100 * product(change) OVER so_far END AS chained_index
FROM linked WINDOW so_far AS (ORDER BY year)"""
)
