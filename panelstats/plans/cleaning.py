"""From the raw panel feed to the clean, current panel every analysis reads.

The raw feed repeats and revises cells and carries dirty labels. A check of single rows adds the
resolved country, the normalised sex and age band and the first panel rule a row breaks (if any).
The quarantine needs no more than that. The current panel takes the latest valid row of each cell.
The audits of versions (superseded revisions, per-file load quality) read the classified feed,
which has each record's place among the versions of its cell but none of the descriptive columns,
so that little is shuffled and written.

A cell is (country_code, area, year, sex, age). Within a cell the latest ``released_at`` wins,
ties going to the larger ``record_id``; exact repeats of a record count once.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rates import row_rate
from ..operators.latest import bring_together, latest_per_key, rank_versions
from ..operators.resolve import country_lookup, resolve_column
from ..operators.validate import with_rule_check
from ..session import materialize, scratch_path
from ..sources import tables

CELL_KEY = ("country_code", "area", "year", "sex", "age")

CURRENT_PANEL_COLUMNS = (
    "record_id",
    "country_code",
    "country",
    "continent",
    "area",
    "year",
    "sex",
    "age",
    "cases",
    "population",
    "rate",
    "hdi",
    "gdp_for_year",
    "gdp_per_capita",
    "generation",
    "released_at",
)

_RAW_COLUMNS = (
    "record_id",
    "country",
    "area",
    "year",
    "sex",
    "age",
    "cases",
    "population",
    "hdi",
    "gdp_for_year",
    "gdp_per_capita",
    "generation",
    "source",
    "released_at",
)


def checked_cells(raw: DataFrame, countries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every raw row with country_code, country_name, continent, sex_norm, age_norm and reason."""
    return with_rule_check(resolve_column(raw.select(*_RAW_COLUMNS), countries, aliases))


def classify_cells(raw: DataFrame, countries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every raw row with its cell, counts, source, reason, version_rank and winner_id (the last
    two NULL for rows that break a rule)."""
    checked = checked_cells(raw, countries, aliases).select(
        "record_id", "country_code", "area", "year", "sex_norm", "age_norm", "cases", "population",
        "source", "released_at", "reason",
    )
    # One pass for all rows: those that break a rule are no versions of a cell, and their own ids
    # keep them out of the cells and spread over the cluster.
    broken = F.col("reason").isNotNull()
    key = ["country_code", "area", "year", "sex_norm", "age_norm", "_broken_id"]
    checked = checked.withColumn("_broken_id", F.when(broken, F.col("record_id")))
    ranked = rank_versions(
        bring_together(checked, key, raw.count()),
        key=key,
        order_desc=["released_at", "record_id"],
        id_col="record_id",
    )
    return ranked.withColumns(
        {name: F.when(~broken, F.col(name)) for name in ("version_rank", "winner_id")}
    ).drop("_broken_id")


def current_cells(raw: DataFrame, countries: DataFrame, aliases: DataFrame) -> DataFrame:
    """The current panel: the latest valid row of every cell."""
    valid = checked_cells(raw, countries, aliases).where("reason is null").select(
        "record_id",
        "country_code",
        "area",
        "year",
        F.col("sex_norm").alias("sex"),
        F.col("age_norm").alias("age"),
        "cases",
        "population",
        "hdi",
        "gdp_for_year",
        "gdp_per_capita",
        "generation",
        "released_at",
    )
    latest = latest_per_key(
        bring_together(valid, CELL_KEY, raw.count()), CELL_KEY, ["released_at", "record_id"]
    )
    # Names are added last, so that they aren't shuffled with the rows.
    names = countries.select("country_code", F.col("country_name").alias("country"), "continent")
    named = latest.join(F.broadcast(names.dropDuplicates(["country_code"])), "country_code", "left")
    return named.withColumn("rate", row_rate()).select(*CURRENT_PANEL_COLUMNS)


def quarantined(checked: DataFrame) -> DataFrame:
    """One row per record_id that breaks a rule, with the first rule broken."""
    return checked.where(F.col("reason").isNotNull()).select("record_id", "reason").distinct()


def superseded_from_classified(classified: DataFrame) -> DataFrame:
    """Valid records that a later release of the same cell replaced."""
    return (
        classified.where(F.col("reason").isNull() & (F.col("record_id") != F.col("winner_id")))
        .select(
            "record_id",
            "country_code",
            "area",
            "year",
            F.col("sex_norm").alias("sex"),
            F.col("age_norm").alias("age"),
            "released_at",
            F.col("winner_id").alias("superseded_by"),
        )
        .distinct()
    )


def load_quality_from_classified(classified: DataFrame) -> DataFrame:
    """Per release file: raw rows, repeated rows, invalid, superseded and kept records.

    Records are first collapsed with a partial aggregate (copies of a record share a status),
    then counted per file; no join is needed.
    """
    status = (
        F.when(F.col("reason").isNotNull(), F.lit("invalid"))
        .when(F.col("record_id") == F.col("winner_id"), F.lit("kept"))
        .otherwise(F.lit("superseded"))
    )
    per_record = (
        classified.select("source", "record_id", status.alias("status"))
        .groupBy("source", "record_id", "status")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        per_record.groupBy("source")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("status") == "invalid").alias("invalid"),
            F.count_if(F.col("status") == "superseded").alias("superseded"),
            F.count_if(F.col("status") == "kept").alias("kept"),
        )
        .select(
            "source",
            "rows",
            "records",
            (F.col("rows") - F.col("records")).alias("repeated_rows"),
            "invalid",
            "superseded",
            "kept",
        )
    )


# Materialised tables per (application, tables folder): the classified feed and the current
# panel are each written once per session and state of the tables' files, and shared by every analysis
# that reads them.
_TABLES: dict[tuple, dict[str, str]] = {}
_LOCK = threading.RLock()


def _memo_key(spark: SparkSession, tables_dir: str) -> tuple:
    return (spark.sparkContext.applicationId, tables_dir, tables.tables_version(spark, tables_dir))


def _memoized(spark: SparkSession, tables_dir: str, name: str, build) -> DataFrame:
    key = _memo_key(spark, tables_dir)
    with _LOCK:
        paths = _TABLES.setdefault(key, {})
        if name not in paths:
            path = scratch_path(spark, name)
            materialize(build(), name, path)
            paths[name] = path
    return spark.read.parquet(paths[name])


def _feed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    readers = (tables.panel_cells, tables.countries, tables.country_aliases)
    return tuple(read(spark, tables_dir) for read in readers)


def classified_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classified raw feed of ``tables_dir``, materialised once per session."""
    return _memoized(
        spark, tables_dir, "classified_cells", lambda: classify_cells(*_feed(spark, tables_dir))
    )


def current_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, current panel: valid rows only, one row per cell, latest release winning."""
    return _memoized(
        spark,
        tables_dir,
        "current_panel",
        lambda: current_cells(*_feed(spark, tables_dir)),
    )


def write_current_panel(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Write the current panel as a Parquet table at ``path`` and return it."""
    return materialize(current_panel(spark, tables_dir), "", path)


def validate_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: panel rows that break a rule, one row per record_id with the first reason.

    The rows are written as a table in a new folder."""
    return write_quarantine(spark, tables_dir, scratch_path(spark, "quarantine"))


def write_quarantine(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Write the panel rows that break a rule to ``path``."""
    return materialize(quarantined(checked_cells(*_feed(spark, tables_dir))), "", path)


def superseded_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records replaced by a later release of their cell, with the record that won."""
    return superseded_from_classified(classified_cells(spark, tables_dir))


def load_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: rows, records, repeated rows, invalid, superseded and kept records."""
    return load_quality_from_classified(classified_cells(spark, tables_dir))


def continent_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw country spelling with its country, continent and row count."""
    raw = tables.panel_cells(spark, tables_dir)
    texts = (
        raw.where(F.col("country").isNotNull())
        .groupBy(F.col("country").alias("country_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    looked_up = country_lookup(
        texts, tables.countries(spark, tables_dir), tables.country_aliases(spark, tables_dir)
    )
    return looked_up.select("country_text", "country_code", "country_name", "continent", "rows")


def parse_gdp(col: str = "gdp_for_year"):
    """Whole number from GDP text: commas and white space removed, then ASCII digits only.

    NULL for other text, empty text, NULL and values beyond the bigint range.
    """
    stripped = F.regexp_replace(F.col(col), r"(?U)[\s,]", "")
    return F.when(stripped.rlike(r"^[0-9]+$"), stripped.try_cast("bigint"))


def parse_gdp_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly GDP text of every current panel row parsed into a whole number."""
    panel = current_panel(spark, tables_dir)
    return panel.select("record_id", "gdp_for_year", parse_gdp().alias("gdp_value"))


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their names.
# It states the same cleaning rules independently of the DataFrame code above and is used to
# test it. ``CLEANING_CTES`` defines ``classified`` and ``current_panel`` for later queries.


def duck_norm(expr: str) -> str:
    """DuckDB form of the name normalisation: NFC, white space collapsed and trimmed, lower."""
    return (
        f"nfc_normalize(lower(trim(regexp_replace(nfc_normalize({expr}), '\\s+', ' ', 'g'))))"
    )


def duck_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def _duck_age(expr: str) -> str:
    from ..operators.validate import AGE_BANDS

    whens = " ".join(f"WHEN '{b.lower()}' THEN '{b}'" for b in AGE_BANDS)
    return f"CASE lower({duck_trim(expr)}) {whens} END"


CLEANING_CTES = f"""
name_index AS (
  SELECT norm_name,
         CASE WHEN count(DISTINCT country_code) = 1 THEN min(country_code) END AS country_code
  FROM (SELECT {duck_norm('country_name')} AS norm_name, country_code FROM countries
        UNION ALL
        SELECT {duck_norm('alias')}, country_code FROM country_aliases) n
  GROUP BY norm_name
),
text_lookup AS (
  SELECT t.country_text, i.country_code
  FROM (SELECT DISTINCT country AS country_text FROM panel_cells WHERE country IS NOT NULL) t
  LEFT JOIN name_index i ON i.norm_name = {duck_norm('t.country_text')}
),
checked AS (
  SELECT p.*, l.country_code, c.country_name, c.continent,
         CASE WHEN lower({duck_trim('p.sex')}) IN ('male', 'female')
              THEN lower({duck_trim('p.sex')}) END AS sex_norm,
         {_duck_age('p.age')} AS age_norm
  FROM panel_cells p
  LEFT JOIN text_lookup l ON p.country = l.country_text
  LEFT JOIN countries c ON c.country_code = l.country_code
),
classified AS (
  SELECT *,
         CASE WHEN country_code IS NULL THEN 'unknown_country'
              WHEN year IS NULL OR year < 1985 OR year > 2016 THEN 'bad_year'
              WHEN sex_norm IS NULL THEN 'bad_sex'
              WHEN age_norm IS NULL THEN 'bad_age'
              WHEN cases IS NULL OR population IS NULL THEN 'missing_count'
              WHEN cases < 0 OR population < 0 THEN 'negative_count'
              WHEN population = 0 THEN 'zero_population'
              WHEN cases > population THEN 'cases_exceed_population'
         END AS reason
  FROM checked
),
ranked AS (
  SELECT *,
         row_number() OVER cell_w AS version_rank,
         first_value(record_id) OVER cell_w AS winner_id
  FROM classified
  WHERE reason IS NULL
  WINDOW cell_w AS (PARTITION BY country_code, area, year, sex_norm, age_norm
                    ORDER BY released_at DESC, record_id DESC)
),
current_panel AS (
  SELECT record_id, country_code, country_name AS country, continent, area, year,
         sex_norm AS sex, age_norm AS age, cases, population,
         CAST(cases AS DOUBLE) * 100000 / CAST(population AS DOUBLE) AS rate,
         hdi, gdp_for_year, gdp_per_capita, generation, released_at
  FROM ranked
  WHERE version_rank = 1
)"""


def with_cleaning(select_sql: str) -> str:
    """A full statement: the cleaning CTEs followed by ``select_sql``."""
    return f"WITH {CLEANING_CTES}\n{select_sql}"


CURRENT_PANEL_SQL = with_cleaning("SELECT * FROM current_panel")

VALIDATE_CELLS_SQL = with_cleaning(
    "SELECT DISTINCT record_id, reason FROM classified WHERE reason IS NOT NULL"
)

SUPERSEDED_REVISIONS_SQL = with_cleaning(
    """SELECT DISTINCT record_id, country_code, area, year, sex_norm AS sex, age_norm AS age,
       released_at, winner_id AS superseded_by
FROM ranked WHERE record_id <> winner_id"""
)

LOAD_QUALITY_SUMMARY_SQL = with_cleaning(
    """, status AS (
  SELECT record_id, 'invalid' AS status FROM classified WHERE reason IS NOT NULL
  UNION SELECT record_id, CASE WHEN record_id = winner_id THEN 'kept' ELSE 'superseded' END
  FROM ranked
), per_source AS (
  SELECT source, count(*) AS rows, count(DISTINCT record_id) AS records
  FROM panel_cells GROUP BY source
), per_status AS (
  SELECT r.source,
         count(*) FILTER (WHERE s.status = 'invalid') AS invalid,
         count(*) FILTER (WHERE s.status = 'superseded') AS superseded,
         count(*) FILTER (WHERE s.status = 'kept') AS kept
  FROM (SELECT DISTINCT source, record_id FROM panel_cells) r
  JOIN status s USING (record_id)
  GROUP BY r.source
)
SELECT p.source, p.rows, p.records, p.rows - p.records AS repeated_rows,
       coalesce(s.invalid, 0) AS invalid, coalesce(s.superseded, 0) AS superseded,
       coalesce(s.kept, 0) AS kept
FROM per_source p LEFT JOIN per_status s USING (source)"""
).replace("\n, status AS", ", status AS")

CONTINENT_LOOKUP_SQL = with_cleaning(
    """SELECT t.country_text, l.country_code, c.country_name, c.continent, t.rows
FROM (SELECT country AS country_text, count(*) AS rows FROM panel_cells
      WHERE country IS NOT NULL GROUP BY country) t
JOIN text_lookup l USING (country_text)
LEFT JOIN countries c ON c.country_code = l.country_code"""
)

PARSE_GDP_TEXT_SQL = with_cleaning(
    """SELECT record_id, gdp_for_year,
       CASE WHEN regexp_matches(regexp_replace(gdp_for_year, '[\\s,]', '', 'g'), '^[0-9]+$')
            THEN TRY_CAST(regexp_replace(gdp_for_year, '[\\s,]', '', 'g') AS BIGINT) END
       AS gdp_value
FROM current_panel"""
)
