"""Every job that has reference SQL, compared with DuckDB over the same
tables, on the smallest scale and on the copy with NULLs and repeats."""

import importlib

import pytest

from tests.helpers import assert_same_rows, duck, duck_columns, rows_of_duck, rows_of_spark

MODULES = ["search_log", "behaviour", "corpus", "feed", "word_scores", "ledger", "cells", "dates"]


def reference_cases():
    cases = []
    for name in MODULES:
        mod = importlib.import_module(f"tallyframe.plans.{name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[:-4].lower()
                cases.append(pytest.param(mod, job, getattr(mod, attr), id=job))
    return cases


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    base = f"{data_root}/{request.param}"
    return base, duck(base)


@pytest.mark.parametrize("mod,job,sql", reference_cases())
def test_job_matches_reference(spark, tables, mod, job, sql):
    base, con = tables
    df = getattr(mod, job)(spark, base)
    assert df.columns == duck_columns(con, sql)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql))
