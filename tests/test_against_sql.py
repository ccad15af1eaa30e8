"""Test every query that has an exact result against its reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from shoplake import plain_sql
from shoplake.cli import all_queries
from tests.support import assert_matches_sql

QUERIES = all_queries()


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir"])
def comparisons(spark, request) -> Iterator[dict[str, Future]]:
    """Compare the selected queries on one data directory, concurrently as each leaves cores idle."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), plain_sql.load(name), data_dir
        )

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() & plain_sql.list_sql_files().keys())
)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
