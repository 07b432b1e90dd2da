"""Exploratory analyses of the panel: profiles, pooled rates, rankings, spreads and trends.

Every job takes ``(spark, tables_dir)``, reads the current panel (see :mod:`.cleaning`) unless
it profiles the raw feed, and returns a DataFrame. Three different "rates" appear and are kept
apart on purpose:

* the **pooled rate** of a group, sum(cases) * 100000 / sum(population);
* the **mean row rate**, the unweighted mean of the rows' own rates;
* the **mean yearly rate**, the unweighted mean of a country's yearly pooled rates.

Each job with a fixed answer has a reference SQL statement (DuckDB dialect) beside it, named
``<JOB>_SQL``, that restates it over the raw tables for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rates import from_log_target, log_target, pooled_rate, rate_to_count
from ..functions.stats import t_quantile_value
from ..functions.text import normalize_name_text
from ..operators.aggregate import annotate, group_means, pooled_rates, two_level
from ..operators.distribution import box_outliers, box_stats, histogram, linear_trend
from ..operators.ranking import level_order, top_n_ties
from ..operators.validate import AGE_BANDS, UNMATCHED_BAND_ORDER, age_band, band_order
from ..sources import tables
from .cleaning import CURRENT_PANEL_COLUMNS, current_panel, duck_trim, with_cleaning

CATEGORICAL_COLUMNS = ("continent", "country", "sex", "age", "generation")


# ---------------------------------------------------------------- profiles of the raw feed


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw panel column with its position, type, the row count and its null count."""
    raw = tables.panel_cells(spark, tables_dir)
    fields = raw.schema.fields
    counts = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            (F.col("_rows") - F.col(f"_c{i}")).alias("nulls"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e")).select(
        "e.column_name", "e.position", "e.data_type", "rows", "e.nulls"
    )


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct values of every raw panel column; NULL, when present, counts as one."""
    raw = tables.panel_cells(spark, tables_dir)
    types = list(dict.fromkeys(f.dataType for f in raw.schema))
    # A row per value with a column per type, not one per column of the panel: rows stay small.
    values = [
        F.struct(
            F.lit(i).alias("place"),
            *[
                (F.col(f.name) if f.dataType == t else F.lit(None).cast(t)).alias(f"value_{j}")
                for j, t in enumerate(types)
            ],
        )
        for i, f in enumerate(raw.schema)
    ]
    distinct = raw.select(F.inline(F.array(*values))).distinct()
    counts = distinct.agg(*[F.count_if(F.col("place") == i).alias(c) for i, c in enumerate(raw.columns)])
    return counts.unpivot([], raw.columns, "column_name", "distinct_values")


def recode_age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw age text with its band label and band order (7 when unmatched)."""
    raw = tables.panel_cells(spark, tables_dir)
    per_text = raw.groupBy(F.col("age").alias("age_text")).agg(F.count(F.lit(1)).alias("rows"))
    band = age_band("age_text")
    return per_text.select(
        "age_text",
        F.coalesce(band, F.col("age_text")).alias("band"),
        F.when(band.isNull(), F.lit(UNMATCHED_BAND_ORDER)).otherwise(band_order(band)).alias(
            "band_order"
        ),
        "rows",
    )


# ---------------------------------------------------------------- profiles of the current panel


def category_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levels of each categorical column in code-point order, with their row counts.

    The five columns are unpivoted and counted in one pass (one scan, map-side combine)."""
    panel = current_panel(spark, tables_dir)
    long = panel.unpivot([], list(CATEGORICAL_COLUMNS), "column_name", "level").where(
        F.col("level").isNotNull()
    )
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows"))
    return level_order(counts, "level", "level", partition=["column_name"]).select(
        "column_name", "level", "level_order", "rows"
    )


def null_fractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of NULL values in each current panel column (NaN is not NULL)."""
    panel = current_panel(spark, tables_dir)
    cols = list(CURRENT_PANEL_COLUMNS)
    counts = panel.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in cols]
    )
    long = counts.unpivot(["_rows"], cols, "column_name", "present")
    nulls = F.col("_rows") - F.col("present")
    return long.select(
        "column_name",
        nulls.alias("nulls"),
        F.try_divide(nulls.cast("double"), F.col("_rows").cast("double")).alias("null_fraction"),
    )


def rows_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of panel observations per year present."""
    panel = current_panel(spark, tables_dir)
    return panel.groupBy("year").agg(F.count(F.lit(1)).alias("rows"))


def annotate_year_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every panel row with the number of panel rows sharing its year."""
    panel = current_panel(spark, tables_dir)
    per_year = panel.groupBy("year").agg(F.count(F.lit(1)).alias("year_rows"))
    return annotate(panel.select("record_id", "year"), per_year, ["year"]).select(
        "record_id", "year", "year_rows"
    )


def least_observed_countries(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Countries with the fewest panel rows: bottom ``n`` with ties kept."""
    panel = current_panel(spark, tables_dir)
    counts = panel.groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
    return top_n_ties(counts, "rows", -n).select("country", "rows", "rank")


def row_rate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row: the rate, its log(1 + rate) target and both round trips back."""
    panel = current_panel(spark, tables_dir)
    with_log = panel.select("record_id", "rate", "population", log_target("rate").alias("rate_log"))
    return with_log.select(
        "record_id",
        "rate",
        "rate_log",
        from_log_target("rate_log").alias("rate_back"),
        rate_to_count("rate").alias("cases_back"),
    )


def country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per country: coverage, totals, pooled and mean rates, GDP, HDI share."""
    panel = current_panel(spark, tables_dir)
    return panel.groupBy("country_code", "country", "continent").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("year").alias("years"),
        F.count_distinct("area").alias("areas"),
        F.sum("cases").alias("cases"),
        F.sum("population").alias("population"),
        pooled_rate().alias("rate"),
        F.avg("rate").alias("mean_rate"),
        F.avg("gdp_per_capita").alias("mean_gdp_per_capita"),
        F.avg(F.col("hdi").isNotNull().cast("double")).alias("hdi_share"),
    )


# ---------------------------------------------------------------- pooled rates


def top_countries_by_rate(spark: SparkSession, tables_dir: str, n: int = 25) -> DataFrame:
    """Countries with the highest pooled rate over all years: top ``n`` with ties kept."""
    panel = current_panel(spark, tables_dir)
    rates = pooled_rates(panel, ["country"])
    return top_n_ties(rates, "rate", n).select("country", "cases", "population", "rate", "rank")


def country_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled rate of every country over all years, with its continent."""
    panel = current_panel(spark, tables_dir)
    return pooled_rates(panel, ["country_code", "country", "continent"])


def country_year_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled rate per country and year."""
    panel = current_panel(spark, tables_dir)
    return pooled_rates(panel, ["country_code", "country", "year"])


def rate_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pooled_rates(current_panel(spark, tables_dir), ["year"])


def rate_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pooled_rates(current_panel(spark, tables_dir), ["sex"])


def rate_by_year_and_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pooled_rates(current_panel(spark, tables_dir), ["year", "sex"])


def rate_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled rate per age band, with the band order 1..6."""
    rates = pooled_rates(current_panel(spark, tables_dir), ["age"])
    return rates.select("age", band_order("age").alias("age_order"), "cases", "population", "rate")


def rate_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled rate per continent, continents numbered by ascending rate."""
    rates = pooled_rates(current_panel(spark, tables_dir), ["continent"])
    return level_order(rates, "rate", "continent", "rate_order")


def mean_cases_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cases per panel row in each continent, continents numbered by that mean."""
    panel = current_panel(spark, tables_dir)
    means = panel.groupBy("continent").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("cases").alias("_cases")
    )
    means = means.select(
        "continent", "rows", (F.col("_cases").cast("double") / F.col("rows")).alias("mean_cases")
    )
    return level_order(means, "mean_cases", "continent", "mean_order")


def country_rate_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries numbered by ascending mean row rate, ties by name."""
    means = group_means(current_panel(spark, tables_dir), ["country"], {"mean_rate": "rate"})
    return level_order(means, "mean_rate", "country")


def country_mean_rate(
    spark: SparkSession, tables_dir: str, country: str | None = None, digits: int = 2
) -> DataFrame:
    """Unweighted mean row rate of one country, also rounded half to even to ``digits``.

    ``country`` is free text resolved like the panel's country names; by default the country
    with the highest pooled rate (ties: first name). Unknown names give one row with 0 rows.
    """
    panel = current_panel(spark, tables_dir)
    per_country = panel.groupBy("country_code", "country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("rate").alias("mean_rate"),
        pooled_rate().alias("_pooled"),
    )
    if country is None:
        chosen = per_country.orderBy(F.desc("_pooled"), F.asc("country")).limit(1)
        chosen = chosen.select("country_code", "country")
    else:
        from ..operators.resolve import name_index

        index = name_index(tables.countries(spark, tables_dir), tables.country_aliases(spark, tables_dir))
        wanted = spark.createDataFrame([(normalize_name_text(country), country)], "norm_name string, text string")
        ref = tables.countries(spark, tables_dir).select("country_code", "country_name")
        chosen = (
            wanted.join(index, "norm_name", "left")
            .join(ref, "country_code", "left")
            .select("country_code", F.coalesce("country_name", "text").alias("country"))
        )
    stats = per_country.select("country_code", "rows", "mean_rate")
    out = chosen.join(stats, "country_code", "left")
    return out.select(
        "country",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "mean_rate",
        F.bround("mean_rate", digits).alias("mean_rate_rounded"),
    )


def annotate_group_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every panel row with the pooled rate of its country and year."""
    panel = current_panel(spark, tables_dir)
    groups = panel.groupBy("country_code", "year").agg(pooled_rate().alias("country_year_rate"))
    annotated = annotate(panel.select("record_id", "country_code", "year"), groups, ["country_code", "year"])
    return annotated.select("record_id", "country_code", "year", "country_year_rate")


def approx_rate_quartiles(
    spark: SparkSession, tables_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate quartiles of row rates per country, from mergeable sketches.

    Each value is an observed rate whose position is within 1/accuracy of the exact one."""
    panel = current_panel(spark, tables_dir)
    q = panel.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("rate", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return q.select(
        "country", "rows", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


# ---------------------------------------------------------------- distributions and spreads


def rate_distribution(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Histogram of row rates in equal-width bins, empty bins included."""
    return histogram(current_panel(spark, tables_dir), "rate", bins)


def _country_mean_rates(panel: DataFrame) -> DataFrame:
    return panel.groupBy("continent", "country").agg(F.avg("rate").alias("mean_rate"))


def continent_rate_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics per continent of the countries' unweighted mean rates."""
    return box_stats(_country_mean_rates(current_panel(spark, tables_dir)), ["continent"], "mean_rate")


def continent_rate_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries whose mean rate lies beyond their continent's whiskers."""
    values = _country_mean_rates(current_panel(spark, tables_dir))
    return (
        box_outliers(values, ["continent"], "mean_rate")
        .where(F.col("side").isNotNull())
        .select("continent", "country", "mean_rate", "side")
    )


def _country_year_pooled(panel: DataFrame) -> DataFrame:
    return pooled_rates(panel, ["year", "country"]).select("year", "country", "rate")


def year_rate_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics per year of the countries' pooled rates in that year."""
    return box_stats(_country_year_pooled(current_panel(spark, tables_dir)), ["year"], "rate")


def year_rate_outliers(
    spark: SparkSession, tables_dir: str, threshold: float = 48.0
) -> DataFrame:
    """Country-years beyond the year's whiskers or with a rate above ``threshold``."""
    values = _country_year_pooled(current_panel(spark, tables_dir))
    marked = box_outliers(values, ["year"], "rate").withColumn(
        "above_threshold", F.col("rate") > threshold
    )
    return marked.where(F.col("side").isNotNull() | F.col("above_threshold")).select(
        "year", "country", "rate", "side", "above_threshold"
    )


def _age_country_pooled(panel: DataFrame) -> DataFrame:
    return pooled_rates(panel, ["age", "country"]).select("age", "country", "rate")


def age_rate_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box statistics per age band of the countries' pooled rates within the band."""
    return box_stats(_age_country_pooled(current_panel(spark, tables_dir)), ["age"], "rate")


def age_rate_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries whose pooled rate within an age band lies beyond that band's whiskers."""
    values = _age_country_pooled(current_panel(spark, tables_dir))
    return (
        box_outliers(values, ["age"], "rate")
        .where(F.col("side").isNotNull())
        .select("age", "country", "rate", "side")
    )


# ---------------------------------------------------------------- scatter plots and trends


def cases_vs_gdp(spark: SparkSession, tables_dir: str, threshold: float = 2000.0) -> DataFrame:
    """Per country: mean cases per row against mean GDP per capita; flag mean cases > threshold."""
    panel = current_panel(spark, tables_dir)
    means = group_means(
        panel, ["country", "continent"], {"mean_cases": "cases", "mean_gdp_per_capita": "gdp_per_capita"}
    )
    return means.select(
        "country",
        "continent",
        "mean_cases",
        "mean_gdp_per_capita",
        (F.col("mean_cases") > threshold).alias("flagged"),
    )


def population_vs_rate(
    spark: SparkSession, tables_dir: str, rate_limit: float = 35.0, population_limit: float = 4e8
) -> DataFrame:
    """Per country: the sum over years of the yearly mean cell population, against the mean of
    the yearly pooled rates; flag either above its limit."""
    per = two_level(current_panel(spark, tables_dir), ["country"], "year")
    return per.select(
        "country",
        F.col("periods").alias("years"),
        F.col("sum_mean_population").alias("mean_cell_population"),
        F.col("mean_period_rate").alias("mean_yearly_rate"),
        (
            (F.col("mean_period_rate") > rate_limit)
            | (F.col("sum_mean_population") > population_limit)
        ).alias("flagged"),
    )


def population_rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear trend with 95% band of mean cell population against mean yearly rate."""
    points = population_vs_rate(spark, tables_dir)
    return linear_trend(points, x="mean_yearly_rate", y="mean_cell_population")


def gdp_vs_rate(
    spark: SparkSession, tables_dir: str, gdp_limit: float = 64000.0, rate_limit: float = 40.0
) -> DataFrame:
    """Per country: mean GDP per capita, pooled rate and total population; flag rich or
    high-rate countries."""
    panel = current_panel(spark, tables_dir)
    per = panel.groupBy("country").agg(
        F.avg("gdp_per_capita").alias("mean_gdp_per_capita"),
        pooled_rate().alias("rate"),
        F.sum("population").alias("population"),
    )
    return per.withColumn(
        "flagged", (F.col("mean_gdp_per_capita") > gdp_limit) | (F.col("rate") > rate_limit)
    )


def gdp_rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear trend with 95% band of pooled rate against mean GDP per capita."""
    return linear_trend(gdp_vs_rate(spark, tables_dir), x="mean_gdp_per_capita", y="rate")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_POOLED = "CAST(sum(cases) AS DOUBLE) * 100000 / CAST(sum(population) AS DOUBLE)"
_AGE_ORDER = "CASE age " + " ".join(f"WHEN '{b}' THEN {i}" for i, b in enumerate(AGE_BANDS, 1)) + " ELSE 7 END"


def _panel_sql(select_sql: str) -> str:
    return with_cleaning(select_sql)


def _profile_sql() -> str:
    from ..sources.tables import PANEL_CELLS_SCHEMA

    parts = [
        f"SELECT '{f.name}' AS column_name, {i} AS position, '{f.dataType.simpleString()}' AS data_type, "
        f"count(*) AS rows, count(*) - count({f.name}) AS nulls FROM panel_cells"
        for i, f in enumerate(PANEL_CELLS_SCHEMA.fields, 1)
    ]
    return "\nUNION ALL\n".join(parts)


def _distinct_sql() -> str:
    from ..sources.tables import PANEL_CELLS_SCHEMA

    parts = [
        f"SELECT '{f.name}' AS column_name, count(DISTINCT {f.name}) + max(CASE WHEN {f.name} IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM panel_cells"
        for f in PANEL_CELLS_SCHEMA.fields
    ]
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _profile_sql()
DISTINCT_COUNTS_SQL = _distinct_sql()

RECODE_AGE_BANDS_SQL = f"""
WITH t AS (SELECT age AS age_text, count(*) AS rows FROM panel_cells GROUP BY age),
b AS (SELECT *, CASE lower({duck_trim('age_text')}) {' '.join(f"WHEN '{x.lower()}' THEN '{x}'" for x in AGE_BANDS)} END AS band_label FROM t)
SELECT age_text, coalesce(band_label, age_text) AS band,
       CASE band_label {' '.join(f"WHEN '{x}' THEN {i}" for i, x in enumerate(AGE_BANDS, 1))} ELSE 7 END AS band_order,
       rows
FROM b"""

CATEGORY_LEVELS_SQL = _panel_sql(
    ", long AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS level FROM current_panel WHERE {c} IS NOT NULL"
        for c in CATEGORICAL_COLUMNS
    )
    + """)
SELECT column_name, level, row_number() OVER (PARTITION BY column_name ORDER BY level) AS level_order,
       rows
FROM (SELECT column_name, level, count(*) AS rows FROM long GROUP BY ALL) g"""
)

NULL_FRACTIONS_SQL = _panel_sql(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls, "
        f"CAST(count(*) - count({c}) AS DOUBLE) / count(*) AS null_fraction FROM current_panel"
        for c in CURRENT_PANEL_COLUMNS
    )
)

ROWS_PER_YEAR_SQL = _panel_sql("SELECT year, count(*) AS rows FROM current_panel GROUP BY year")

ANNOTATE_YEAR_ROW_COUNTS_SQL = _panel_sql(
    "SELECT record_id, year, count(*) OVER (PARTITION BY year) AS year_rows FROM current_panel"
)

LEAST_OBSERVED_COUNTRIES_SQL = _panel_sql(
    """SELECT country, rows, rank FROM (
  SELECT country, rows, rank() OVER (ORDER BY rows) AS rank
  FROM (SELECT country, count(*) AS rows FROM current_panel GROUP BY country) c
) r WHERE rank <= 10"""
)

ROW_RATE_FEATURES_SQL = _panel_sql(
    """SELECT record_id, rate, ln(1 + rate) AS rate_log, exp(ln(1 + rate)) - 1 AS rate_back,
       rate * population / 100000 AS cases_back
FROM current_panel"""
)

COUNTRY_SUMMARY_SQL = _panel_sql(
    f"""SELECT country_code, country, continent, count(*) AS rows, min(year) AS first_year,
       max(year) AS last_year, count(DISTINCT year) AS years, count(DISTINCT area) AS areas,
       CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(population) AS BIGINT) AS population,
       {_POOLED} AS rate, avg(rate) AS mean_rate, avg(gdp_per_capita) AS mean_gdp_per_capita,
       avg(CASE WHEN hdi IS NOT NULL THEN 1.0 ELSE 0.0 END) AS hdi_share
FROM current_panel GROUP BY ALL"""
)

TOP_COUNTRIES_BY_RATE_SQL = _panel_sql(
    f"""SELECT country, cases, population, rate, rank FROM (
  SELECT *, rank() OVER (ORDER BY rate DESC) AS rank FROM (
    SELECT country, CAST(sum(cases) AS BIGINT) AS cases,
           CAST(sum(population) AS BIGINT) AS population, {_POOLED} AS rate
    FROM current_panel GROUP BY country) c) r
WHERE rank <= 25"""
)


def _rates_sql(keys: str) -> str:
    return _panel_sql(
        f"""SELECT {keys}, CAST(sum(cases) AS BIGINT) AS cases,
       CAST(sum(population) AS BIGINT) AS population, {_POOLED} AS rate
FROM current_panel GROUP BY {keys}"""
    )


COUNTRY_RATES_SQL = _rates_sql("country_code, country, continent")
COUNTRY_YEAR_RATES_SQL = _rates_sql("country_code, country, year")
RATE_BY_YEAR_SQL = _rates_sql("year")
RATE_BY_SEX_SQL = _rates_sql("sex")
RATE_BY_YEAR_AND_SEX_SQL = _rates_sql("year, sex")
RATE_BY_AGE_SQL = _panel_sql(
    f"""SELECT age, {_AGE_ORDER} AS age_order, CAST(sum(cases) AS BIGINT) AS cases,
       CAST(sum(population) AS BIGINT) AS population, {_POOLED} AS rate
FROM current_panel GROUP BY age"""
)
RATE_BY_CONTINENT_SQL = _panel_sql(
    f"""SELECT *, row_number() OVER (ORDER BY rate, continent) AS rate_order FROM (
  SELECT continent, CAST(sum(cases) AS BIGINT) AS cases,
         CAST(sum(population) AS BIGINT) AS population, {_POOLED} AS rate
  FROM current_panel GROUP BY continent) c"""
)
MEAN_CASES_BY_CONTINENT_SQL = _panel_sql(
    """SELECT *, row_number() OVER (ORDER BY mean_cases, continent) AS mean_order FROM (
  SELECT continent, count(*) AS rows, CAST(sum(cases) AS DOUBLE) / count(*) AS mean_cases
  FROM current_panel GROUP BY continent) c"""
)
COUNTRY_RATE_ORDER_SQL = _panel_sql(
    """SELECT *, row_number() OVER (ORDER BY mean_rate, country) AS level_order FROM (
  SELECT country, count(*) AS rows, avg(rate) AS mean_rate FROM current_panel GROUP BY country) c"""
)
COUNTRY_MEAN_RATE_SQL = _panel_sql(
    f""", per AS (
  SELECT country, count(*) AS rows, avg(rate) AS mean_rate, {_POOLED} AS pooled
  FROM current_panel GROUP BY country)
SELECT country, rows, mean_rate, round_even(mean_rate, 2) AS mean_rate_rounded
FROM per ORDER BY pooled DESC, country LIMIT 1"""
)
ANNOTATE_GROUP_RATES_SQL = _panel_sql(
    """SELECT record_id, country_code, year,
       CAST(sum(cases) OVER g AS DOUBLE) * 100000 / CAST(sum(population) OVER g AS DOUBLE)
       AS country_year_rate
FROM current_panel WINDOW g AS (PARTITION BY country_code, year)"""
)
APPROX_RATE_QUARTILES_SQL = _panel_sql(
    """, positioned AS (
  SELECT country, rate, row_number() OVER (PARTITION BY country ORDER BY rate) AS pos,
         count(*) OVER (PARTITION BY country) AS n
  FROM current_panel)
SELECT country, max(n) AS rows,
       max(rate) FILTER (WHERE pos = CAST(ceil(0.25 * n) AS BIGINT)) AS q25,
       max(rate) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS q50,
       max(rate) FILTER (WHERE pos = CAST(ceil(0.75 * n) AS BIGINT)) AS q75
FROM positioned GROUP BY country"""
)

RATE_DISTRIBUTION_SQL = _panel_sql(
    """, s AS (
  SELECT min(rate) AS lo, max(rate) AS hi, (max(rate) - min(rate)) / 29 AS w FROM current_panel),
o AS (SELECT *, w / 2 + floor((lo - w / 2) / w) * w AS origin FROM s),
b AS (
  SELECT CASE WHEN w = 0 THEN 1 ELSE greatest(1, CAST(ceil((rate - origin) / w) AS INTEGER)) END AS bin
  FROM current_panel, o),
c AS (SELECT bin, count(*) AS count FROM b GROUP BY bin),
g AS (
  SELECT o.*, CAST(x AS INTEGER) AS bin FROM o,
  range(1, (CASE WHEN w = 0 THEN 1 ELSE greatest(1, CAST(ceil((hi - origin) / w) AS INTEGER)) END) + 1) r(x))
SELECT g.bin,
       CASE WHEN w = 0 THEN lo ELSE origin + (g.bin - 1) * w END AS x_min,
       CASE WHEN w = 0 THEN hi ELSE origin + g.bin * w END AS x_max,
       coalesce(c.count, 0) AS count
FROM g LEFT JOIN c USING (bin)"""
)


def _box_sql(values_sql: str, key: str, value: str) -> str:
    """Box statistics and outlier marks over ``values_sql`` (a query with key and value)."""
    return f""", v AS ({values_sql}),
q AS (
  SELECT {key}, count({value}) AS n, quantile_cont({value}, 0.25) AS q1,
         quantile_cont({value}, 0.5) AS median, quantile_cont({value}, 0.75) AS q3
  FROM v GROUP BY {key}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_fence, q3 + 1.5 * (q3 - q1) AS hi_fence FROM q),
wsk AS (
  SELECT f.{key}, min(CASE WHEN v.{value} >= lo_fence THEN v.{value} END) AS lower_whisker,
         max(CASE WHEN v.{value} <= hi_fence THEN v.{value} END) AS upper_whisker
  FROM v JOIN f USING ({key}) GROUP BY f.{key}),
marked AS (
  SELECT v.*, CASE WHEN v.{value} < lower_whisker THEN 'low'
                   WHEN v.{value} > upper_whisker THEN 'high' END AS side
  FROM v JOIN wsk USING ({key})),
box AS (
  SELECT f.{key}, n, q1, median, q3, lower_whisker, upper_whisker,
         (SELECT count(*) FROM marked m WHERE m.{key} = f.{key} AND m.side IS NOT NULL) AS outliers
  FROM f JOIN wsk USING ({key}))
"""


_CONTINENT_VALUES = "SELECT continent, country, avg(rate) AS mean_rate FROM current_panel GROUP BY ALL"
_YEAR_VALUES = f"SELECT year, country, {_POOLED} AS rate FROM current_panel GROUP BY ALL"
_AGE_VALUES = f"SELECT age, country, {_POOLED} AS rate FROM current_panel GROUP BY ALL"

CONTINENT_RATE_SPREAD_SQL = _panel_sql(
    _box_sql(_CONTINENT_VALUES, "continent", "mean_rate") + "SELECT * FROM box"
)
CONTINENT_RATE_OUTLIERS_SQL = _panel_sql(
    _box_sql(_CONTINENT_VALUES, "continent", "mean_rate")
    + "SELECT continent, country, mean_rate, side FROM marked WHERE side IS NOT NULL"
)
YEAR_RATE_SPREAD_SQL = _panel_sql(_box_sql(_YEAR_VALUES, "year", "rate") + "SELECT * FROM box")
YEAR_RATE_OUTLIERS_SQL = _panel_sql(
    _box_sql(_YEAR_VALUES, "year", "rate")
    + "SELECT year, country, rate, side, rate > 48 AS above_threshold FROM marked "
    "WHERE side IS NOT NULL OR rate > 48"
)
AGE_RATE_SPREAD_SQL = _panel_sql(_box_sql(_AGE_VALUES, "age", "rate") + "SELECT * FROM box")
AGE_RATE_OUTLIERS_SQL = _panel_sql(
    _box_sql(_AGE_VALUES, "age", "rate")
    + "SELECT age, country, rate, side FROM marked WHERE side IS NOT NULL"
)

CASES_VS_GDP_SQL = _panel_sql(
    """SELECT country, continent, avg(cases) AS mean_cases,
       avg(gdp_per_capita) AS mean_gdp_per_capita, avg(cases) > 2000 AS flagged
FROM current_panel GROUP BY ALL"""
)

_POPULATION_VS_RATE = f"""
  SELECT country, count(*) AS years, sum(pop) AS mean_cell_population,
         avg(rate) AS mean_yearly_rate,
         avg(rate) > 35 OR sum(pop) > 400000000 AS flagged
  FROM (SELECT country, year, avg(population) AS pop, {_POOLED} AS rate
        FROM current_panel GROUP BY country, year) y
  GROUP BY country"""
POPULATION_VS_RATE_SQL = _panel_sql(_POPULATION_VS_RATE)

_GDP_VS_RATE = f"""
  SELECT country, avg(gdp_per_capita) AS mean_gdp_per_capita, {_POOLED} AS rate,
         CAST(sum(population) AS BIGINT) AS population,
         avg(gdp_per_capita) > 64000 OR {_POOLED} > 40 AS flagged
  FROM current_panel GROUP BY country"""
GDP_VS_RATE_SQL = _panel_sql(_GDP_VS_RATE)


def _t_sql(nu: str) -> str:
    """The t quantile approximation of :func:`..functions.stats.t_quantile` in SQL."""
    from statistics import NormalDist

    x = NormalDist().inv_cdf(0.975)
    g = [
        (x**3 + x) / 4,
        (5 * x**5 + 16 * x**3 + 3 * x) / 96,
        (3 * x**7 + 19 * x**5 + 17 * x**3 - 15 * x) / 384,
        (79 * x**9 + 776 * x**7 + 1482 * x**5 - 1920 * x**3 - 945 * x) / 92160,
    ]
    series = f"({x!r} + {g[0]!r} / {nu} + {g[1]!r} / pow({nu}, 2) + {g[2]!r} / pow({nu}, 3) + {g[3]!r} / pow({nu}, 4))"
    return (
        f"CASE WHEN {nu} < 1 THEN NULL WHEN {nu} = 1 THEN {t_quantile_value(1)!r} "
        f"WHEN {nu} = 2 THEN {t_quantile_value(2)!r} ELSE {series} END"
    )


def _trend_sql(points_sql: str, x: str, y: str) -> str:
    return f""", pts AS (SELECT CAST({x} AS DOUBLE) AS x, CAST({y} AS DOUBLE) AS y FROM ({points_sql}) p
             WHERE {x} IS NOT NULL AND {y} IS NOT NULL),
s AS (
  SELECT count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
         regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy, regr_syy(y, x) AS syy, avg(x) AS x_mean,
         min(x) AS x_lo, max(x) AS x_hi
  FROM pts),
st AS (
  SELECT *, CASE WHEN n >= 3 THEN sqrt(greatest(0.0, syy - sxy * sxy / sxx) / (n - 2)) END AS s,
         {_t_sql('CAST(n - 2 AS DOUBLE)')} AS t
  FROM s WHERE x_hi > x_lo),
g AS (SELECT st.*, CAST(k AS INTEGER) AS point,
             x_lo + (k - 1) * (x_hi - x_lo) / 79 AS gx FROM st, range(1, 81) r(k))
SELECT point, gx AS x, intercept + slope * gx AS fit,
       intercept + slope * gx - t * s * sqrt(1 / n + pow(gx - x_mean, 2) / sxx) AS lower,
       intercept + slope * gx + t * s * sqrt(1 / n + pow(gx - x_mean, 2) / sxx) AS upper,
       slope, intercept
FROM g"""


POPULATION_RATE_TREND_SQL = _panel_sql(
    _trend_sql(_POPULATION_VS_RATE, "mean_yearly_rate", "mean_cell_population")
)
GDP_RATE_TREND_SQL = _panel_sql(_trend_sql(_GDP_VS_RATE, "mean_gdp_per_capita", "rate"))
