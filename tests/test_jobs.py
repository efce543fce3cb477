"""Test each job against its SQL definition and on empty input."""

import pytest

from sightline.catalog import discover_jobs
from sightline.definitions import get_definition_sql
from tests.compare import assert_matches_sql_definition

JOBS = discover_jobs()
SQL_DEFINED_JOBS = [name for name, job in JOBS.items() if get_definition_sql(job)]


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_job_matches_sql_definition(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql_definition(JOBS[name], JOBS[name](spark, data_dir), data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
