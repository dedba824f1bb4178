"""Every job that has a DuckDB statement returns the same rows, on the
sf0.01 tables and on the small tables with nulls and repeated keys."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from vidpulse import jobs
from vidpulse.duckdb_sql import names, sql_for


@pytest.mark.parametrize("name", names())
def test_matches_duckdb(spark, sf001, name):
    job = getattr(jobs, name)
    assert_same(job(spark, sf001), sf001, sql_for(name))


@pytest.mark.parametrize("name", names())
def test_matches_duckdb_on_odd_rows(spark, name):
    root = os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables")
    assert_same(getattr(jobs, name)(spark, root), root, sql_for(name))
