"""Tests that each job with a SQL definition matches that query's output on typical, edge-case and empty inputs."""

import pytest

from shelfcast.cli import get_available_jobs
from shelfcast.sql_definitions import list_sql_definitions
from tests.comparison import assert_same_rows, get_expected_rows

CASES = [
    pytest.param(job, marks=pytest.mark.runs(job, dataset), id=f"{job}-{dataset}")
    for job in sorted(set(list_sql_definitions()) & set(get_available_jobs()))
    for dataset in ("small", "awkward", "empty")
]


@pytest.mark.parametrize("job", CASES)
def test_job_matches_sql_definition(job, result, input_dir):
    assert_same_rows(result, get_expected_rows(input_dir, job))
