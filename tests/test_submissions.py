"""Parsing delivered lines: hand-made lines with every kind of dirt, and a brute-force parser."""

from __future__ import annotations

import re

import duckdb
from pyspark.sql import functions as F

from panelstats.plans import submissions
from panelstats.sources.csv_lines import malformed_lines, parse_lines, parsed_rows

HEADER = "country,area,year,sex,age,cases,population,rate_per_100k,country_year,hdi_for_year,gdp_for_year,gdp_per_capita,generation"
TYPES = ["s", "s", "i", "s", "s", "l", "l", "d", "s", "d", "s", "l", "s"]


def _lines(spark, texts):
    rows = [(i + 1, "f.csv", i + 1, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
    return df.withColumn("received_at", F.lit("2020-01-01").cast("timestamp_ntz"))


def test_dirty_lines(spark):
    # Made-up delivery lines covering each kind of dirt.
    texts = [
        "﻿" + HEADER + "\r",
        '"Val d\'Ombre, South",VAL-0000001,1999,male,5-14 years,NA,,1.5,x,,"1,234",10,Wave\r',
        "",
        "A,B,1999,male,5-14 years,1,2,3,x,,g,10,W",
        '"A,B,1999,male,5-14 years,1,2,3,x,,g,10,W',
        "A,B,1999,male,5-14 years,1,2,3,x,,g,10",
        "A,B,19x9,male,5-14 years,1,2,3,x,,g,10,W",
        'A,B,1999,male,5-14 years,1,2,3.25,x,0.5,"say ""hi""",-10,g',
        "A,B,99999999999,male,5-14 years,1,2,3,x,,g,10,W",
        'A 5" B,"B, ""C""",1999,male,5-14 years,1,2,3,"x","","g,h",10,W "y"',
    ]
    parsed = parse_lines(_lines(spark, texts))
    rows = {r["line_id"]: r for r in parsed_rows(parsed).collect()}
    bad = {r["line_id"]: r["reason"] for r in malformed_lines(parsed).collect()}
    assert bad == {5: "unclosed_quote", 6: "field_count", 7: "bad_number", 9: "bad_number"}
    assert set(rows) == {2, 4, 8, 10}
    assert (rows[10]["country"], rows[10]["area"]) == ('A 5" B', 'B, "C"')
    assert (rows[10]["gdp_for_year"], rows[10]["generation"]) == ("g,h", 'W "y"')
    assert rows[2]["country"] == "Val d'Ombre, South"
    assert rows[2]["cases"] is None and rows[2]["population"] is None and rows[2]["rate"] == 1.5
    assert rows[2]["gdp_for_year"] == "1,234" and rows[2]["generation"] == "Wave"
    assert rows[8]["gdp_for_year"] == 'say "hi"' and rows[8]["gdp_per_capita"] == -10


INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"-?[0-9]+(?:\.[0-9]+)?")


def _split(text):
    """Character-by-character reference split; None when a quoted field isn't closed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            fields.append("".join(buf))
            i = j
            if i < n and text[i] != ",":
                return None
        else:
            j = i
            while j < n and text[j] != ",":
                j += 1
            fields.append(text[i:j])
            i = j
        if i >= n:
            return fields
        i += 1


def _reference(line_no, line):
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1:
        return None
    if text == "":
        return None
    f = _split(text)
    if f is None:
        return "unclosed_quote"
    if len(f) != 13:
        return "field_count"
    for v, t in zip(f, TYPES):
        if t == "s" or v in ("", "NA"):
            continue
        if not (DEC if t == "d" else INT).fullmatch(v):
            return "bad_number"
        if t != "d" and not -(2 ** (31 if t == "i" else 63)) <= int(v) < 2 ** (31 if t == "i" else 63):
            return "bad_number"
    return "ok"


def test_parse_matches_brute_force(spark, sf001):
    rows = duckdb.sql(f"SELECT line_id, line_no, line FROM '{sf001}/submission_lines.parquet'").fetchall()
    want = {lid: _reference(no, line) for lid, no, line in rows}
    got_ok = {r["line_id"] for r in submissions.ingest_submissions(spark, sf001).collect()}
    got_bad = {r["line_id"]: r["reason"] for r in submissions.quarantine_submission_lines(spark, sf001).collect()}
    assert got_ok == {k for k, v in want.items() if v == "ok"}
    assert got_bad == {k: v for k, v in want.items() if v not in (None, "ok")}


def test_upsert_has_one_row_per_cell_and_replay_is_stable(spark, sf001):
    merged = submissions.upsert_submissions(spark, sf001)
    key = ["country_code", "area", "year", "sex", "age"]
    assert merged.count() == merged.select(*key).distinct().count()
    # Replaying all deliveries, or only the older half, onto the merged panel changes nothing.
    valid = submissions.valid_submissions(spark, sf001)
    middle = valid.agg(F.percentile_approx("released_at", 0.5)).first()[0]
    for replayed in (valid, valid.where(F.col("released_at") < middle)):
        again = submissions.merge_submissions(merged, replayed)
        assert again.exceptAll(merged).count() == 0
        assert merged.exceptAll(again).count() == 0
