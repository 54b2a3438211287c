"""Every report that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from fundtrace import jobs
from fundtrace.plans.reference_sql import available, reference_sql

from conftest import assert_same_rows, duckdb_rows

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, dataset, name):
    base = request.getfixturevalue(dataset)
    df = getattr(jobs, name)(spark, base)
    expected = duckdb_rows(base, reference_sql(name))
    assert_same_rows(df, expected)
