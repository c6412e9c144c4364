"""Every job with a plain-SQL statement of its result matches it on the sf0.01 tables and
on the small table of odd rows (nulls, repeats, variant spellings)."""

from __future__ import annotations

import pytest

from orderdeck import jobs
from orderdeck.plans.expected_sql import expected_names, expected_sql
from tests.compare import duckdb_rows, same_rows

NAMES = expected_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_sf001(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    cols, expected = duckdb_rows(sf001, expected_sql(name))
    assert df.columns == cols
    problem = same_rows([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    cols, expected = duckdb_rows(odd, expected_sql(name))
    assert df.columns == cols
    problem = same_rows([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem
