"""Resolve free-text country names to country codes through a normalised name index.

The index holds every canonical name and alias of the reference tables after normalisation
(NFC, white space trimmed and collapsed, case folded). A normalised name that denotes more than
one code is ambiguous and resolves to nothing, so a lookup never multiplies rows.

Resolution runs on the *distinct* raw texts of a fact table (a tiny partial aggregate), and the
resulting text-to-code table is joined back with a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_name
from ..session import join_small, materialize


def name_index(countries: DataFrame, aliases: DataFrame) -> DataFrame:
    """(norm_name, country_code): one row per normalised name, code NULL when ambiguous."""
    names = countries.select(
        F.col("country_name").alias("name"), "country_code"
    ).unionByName(aliases.select(F.col("alias").alias("name"), "country_code"))
    return (
        names.withColumn("norm_name", normalize_name("name"))
        .groupBy("norm_name")
        .agg(
            F.count_distinct("country_code").alias("codes"),
            F.min("country_code").alias("any_code"),
        )
        .select(
            "norm_name",
            F.when(F.col("codes") == 1, F.col("any_code")).alias("country_code"),
        )
    )


def resolve_texts(texts: DataFrame, index: DataFrame, text_col: str = "country_text") -> DataFrame:
    """Add ``country_code`` to a table of distinct texts; NULL for unknown or ambiguous ones."""
    with_norm = texts.withColumn("norm_name", normalize_name(text_col))
    # Written, so that checking its size doesn't normalise all names again.
    written = materialize(index, "name_index")
    return join_small(with_norm, written, "norm_name", "left").drop("norm_name")


def country_lookup(
    texts: DataFrame, countries: DataFrame, aliases: DataFrame, text_col: str = "country_text"
) -> DataFrame:
    """Distinct texts with their country_code, canonical country_name and continent."""
    resolved = resolve_texts(texts, name_index(countries, aliases), text_col)
    ref = countries.select("country_code", "country_name", "continent")
    return resolved.join(F.broadcast(ref.dropDuplicates(["country_code"])), "country_code", "left")


def resolve_column(
    df: DataFrame,
    countries: DataFrame,
    aliases: DataFrame,
    col: str = "country",
    lookup_path: str | None = None,
) -> DataFrame:
    """Add country_code, country_name and continent to every row of ``df`` by its ``col`` text.

    The distinct texts are resolved once and materialised, then joined back. The lookup grows
    with the number of distinct spellings, not with the rows, so it is normally broadcast.
    """
    texts = df.select(F.col(col).alias("country_text")).where(F.col(col).isNotNull()).distinct()
    lookup = materialize(country_lookup(texts, countries, aliases), "country_lookup", lookup_path)
    joined = join_small(df, lookup, df[col] == lookup["country_text"], "left")
    return joined.drop("country_text")
