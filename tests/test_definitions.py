"""Tests that every job with an exact expected result matches its reference SQL definition."""

import pytest

from lookalike import plans, streaming
from lookalike.definitions import load_sql_definitions
from tests.comparison import assert_same_rows, run_sql

SQL_DEFINITIONS = load_sql_definitions()


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_job_matches_sql_definition(spark, odd_dir, name):
    job = getattr(streaming if name in streaming.__all__ else plans, name)
    expected = run_sql(odd_dir, SQL_DEFINITIONS[name])
    assert expected.num_rows > 0
    assert_same_rows(job(spark, odd_dir), expected)
