"""Test corpus jobs that can be expressed in plain SQL against their reference queries."""

import pytest

from shoplake import plain_sql
from shoplake.llm import queries
from tests.support import assert_matches_sql

JOBS = [queries.exact_top_k, queries.substring_dedup, queries.suffix_array_dedup]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), plain_sql.load(job.__name__), sample_dir)
