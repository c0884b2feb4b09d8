"""Every query with a DuckDB statement beside its code returns the same rows."""

import pytest

from ledgerflow import jobs
from ledgerflow.sqltext import sql_files, sql_text
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

NAMES = sorted(sql_files())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    actual = rows_of_spark(getattr(jobs, name)(spark, data_dir))
    expected = rows_of_duck(duck(data_dir), sql_text(name))
    assert_same(actual, expected)
