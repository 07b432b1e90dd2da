"""Every job with a reference SQL statement returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from panelstats.plans import (
    cleaning,
    comparable_rates,
    exploration,
    model_studies,
    modelling,
    publication,
)
from oracle import assert_same_rows


def _cases():
    for module in (
        cleaning, exploration, modelling, comparable_rates, model_studies, publication
    ):
        for name in sorted(dir(module)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                yield pytest.param(module, job, name, id=job)


CASES = list(_cases())


@pytest.mark.parametrize("module,job,sql_name", CASES)
def test_matches_reference_sql(spark, sf001, module, job, sql_name):
    assert_same_rows(getattr(module, job)(spark, sf001), sf001, getattr(module, sql_name))


ODD = [c for c in CASES if c.id not in ("lambda_sweep", "best_lambda")]


@pytest.mark.parametrize("module,job,sql_name", ODD)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, module, job, sql_name):
    assert_same_rows(getattr(module, job)(spark, odd_dir), odd_dir, getattr(module, sql_name))
