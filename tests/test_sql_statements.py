"""Every job that has a SQL statement returns what DuckDB computes from it.

Run over the smallest scale and over the ``odd`` tables, whose nulls,
repeated rows and repeated lookup keys exercise the edge rules.
"""

from __future__ import annotations

import pytest

from taxilens.plans import jobs
from taxilens.plans.sql import sql_statements
from tests.support import assert_same_rows, data_dir, duckdb_result

STATEMENTS = sql_statements()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, scale, name):
    folder = data_dir(scale)
    result = getattr(jobs, name)(spark, folder)
    assert_same_rows(result, duckdb_result(STATEMENTS[name], folder))
