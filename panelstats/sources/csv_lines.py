"""Parse CSV deliveries that are stored one row per line, entirely with JVM-side expressions.

Each stored line is parsed on its own, so the parse is a narrow transformation: no shuffle, no
Python, and it runs the same in batch and in Structured Streaming.

Grammar: fields separated by commas; a field is either quoted, ``"..."`` where a doubled quote
stands for one quote, or unquoted without commas. A quote inside an unquoted field is text. A
line that does not follow the grammar has a quoted field that its quote doesn't end
(``unclosed_quote``). The regular expressions use possessive
quantifiers, so long lines cannot make the matcher backtrack or overflow its stack.

Line 1 of every file is its header and is skipped, as are empty lines. Malformed data lines get
a reason, checked in this order: ``unclosed_quote``, ``field_count`` (not 13 fields) and
``bad_number`` (a numeric field that is neither empty, ``NA`` nor a number of its type).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 13 positional fields of a delivered file, in file order, with their types.
SUBMISSION_FIELDS = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("cases", T.LongType()),
        T.StructField("population", T.LongType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("country_year", T.StringType()),
        T.StructField("hdi", T.DoubleType()),
        T.StructField("gdp_for_year", T.StringType()),
        T.StructField("gdp_per_capita", T.LongType()),
        T.StructField("generation", T.StringType()),
    ]
)

_QUOTED = r'"(?:[^"]++|"")*+"'
_PLAIN = r'(?:[^,"][^,]*+)?+'
_FIELD = rf"(?:{_QUOTED}|{_PLAIN})"
WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+$"
FIELD_TOKEN = rf"(?:^|,)({_FIELD})"
INTEGER = r"^-?[0-9]+$"
DECIMAL = r"^-?[0-9]+(?:\.[0-9]+)?$"
BOM = "﻿"


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop a byte-order mark at the start of line 1 and a trailing carriage return."""
    no_cr = F.regexp_replace(line, r"\r$", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, f"^{BOM}", "")).otherwise(no_cr)


def field_at(text: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a well-formed line, enclosing quotes removed and doubled quotes
    made single. One code-generated regular expression per field; no lambda functions."""
    skip = f"(?:{_FIELD},){{{i}}}" if i else ""
    raw = F.regexp_extract(text, f"^{skip}({_FIELD})", 1)
    unquoted = F.regexp_replace(F.regexp_replace(raw, r'^"|"$', ""), '""', '"')
    return F.when(raw.startswith('"'), unquoted).otherwise(raw)


def field_count(text: Column) -> Column:
    """Number of fields of a well-formed line: one more than the commas outside quotes."""
    outside = F.regexp_replace(text, f"(^|,){_QUOTED}", "$1")
    return F.length(F.regexp_replace(outside, "[^,]", "")) + 1


def _is_missing(value: Column) -> Column:
    return value.isin("", "NA")


def _number_ok(value: Column, dtype: T.DataType) -> Column:
    pattern = DECIMAL if isinstance(dtype, T.DoubleType) else INTEGER
    return _is_missing(value) | (value.rlike(pattern) & value.try_cast(dtype).isNotNull())


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse stored lines.

    Adds ``line_kind`` (header, empty or data), ``reason`` (NULL for a well-formed data line)
    and the 13 typed fields (NULL unless the line is well formed). Each stage is its own
    projection over named columns, so every regular expression runs once per line.
    """
    width = len(SUBMISSION_FIELDS.fields)
    text = clean_line(F.col("line"), F.col("line_no"))
    staged = lines.withColumn("_text", text).withColumn(
        "line_kind",
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("_text") == "", F.lit("empty"))
        .otherwise(F.lit("data")),
    )
    staged = staged.withColumn("_well", F.col("_text").rlike(WELL_FORMED))
    staged = staged.withColumn("_n", F.when(F.col("_well"), field_count(F.col("_text"))))
    complete = F.col("_well") & (F.col("_n") == width)
    staged = staged.select(
        "*",
        *[
            F.when(complete, field_at(F.col("_text"), i)).alias(f"_f{i}")
            for i in range(width)
        ],
    )
    numbers_ok = F.lit(True)
    for i, f in enumerate(SUBMISSION_FIELDS.fields):
        if not isinstance(f.dataType, T.StringType):
            numbers_ok = numbers_ok & _number_ok(F.col(f"_f{i}"), f.dataType)
    reason = (
        F.when(F.col("line_kind") != "data", F.lit(None).cast("string"))
        .when(~F.col("_well"), F.lit("unclosed_quote"))
        .when(F.col("_n") != width, F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    staged = staged.withColumn("reason", reason)
    ok = (F.col("line_kind") == "data") & F.col("reason").isNull()
    typed = []
    for i, f in enumerate(SUBMISSION_FIELDS.fields):
        value = F.col(f"_f{i}")
        if isinstance(f.dataType, T.StringType):
            typed.append(F.when(ok, value).alias(f.name))
        else:
            typed.append(F.when(ok & ~_is_missing(value), value.try_cast(f.dataType)).alias(f.name))
    return staged.select(*lines.columns, "line_kind", "reason", *typed)


def _keep(parsed: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows meeting ``condition``, selected with a generator instead of a filter: a filter
    would be pushed below the parsing projections and re-evaluate them inline."""
    row = F.struct(*[F.col(c) for c in columns])
    chosen = F.when(condition, F.array(row)).otherwise(F.array_repeat(row, 0))
    return parsed.select(F.inline(chosen))


def parsed_rows(parsed: DataFrame) -> DataFrame:
    """The well-formed data lines as typed rows."""
    columns = ["line_id", "file_name", "received_at", "line_no"]
    columns += [f.name for f in SUBMISSION_FIELDS.fields]
    return _keep(parsed, (F.col("line_kind") == "data") & F.col("reason").isNull(), columns)


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """The malformed data lines with their reason and the stored text unchanged."""
    columns = ["line_id", "file_name", "line_no", "reason", "line"]
    return _keep(parsed, F.col("reason").isNotNull(), columns)
