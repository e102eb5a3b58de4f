"""Tests that every job with a SQL definition returns exactly the same rows as that query."""

import pytest

from shelfcast.catalog import JOBS
from shelfcast.definitions import get_sql_definitions
from tests.comparing import assert_same_rows, run_sql

STATEMENTS = get_sql_definitions()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_definition(spark, any_data, name):
    assert_same_rows(JOBS[name](spark, any_data), run_sql(any_data, STATEMENTS[name]))
