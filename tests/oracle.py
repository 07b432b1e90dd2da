"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("panel_cells", "countries", "country_aliases", "submission_lines")


def run_duckdb(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, int):
        return float(v)
    return v


def _close(a, b, rel=1e-6, abs_tol=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x) for x in row)


def assert_same_rows(spark_df, folder: str, sql: str):
    """Same column names and the same multiset of rows, floats to a relative 1e-6."""
    expected, cols = run_duckdb(folder, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_canon(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_canon(v) for v in r) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
