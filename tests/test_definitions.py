"""Tests that each query with a SQL definition exactly matches its reference SQL result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_reference_sql, sample, write_source
from touchpoint import queries
from touchpoint.definitions import has_definition

QUERIES_WITH_SQL = [name for name in queries.__all__ if has_definition(name)]
QUERIES_WITHOUT_SQL = [name for name in queries.__all__ if not has_definition(name)]


@pytest.fixture(scope="module")
def empty_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_source, empty_source):
    """Run the selected comparisons concurrently, since each mostly waits on small Spark jobs."""
    sources = {
        "sample": sample("sf0.001"),
        "awkward": awkward_source,
        "empty": empty_source,
    }

    def compare(name: str, dataset: str) -> None:
        assert_matches_reference_sql(
            getattr(queries, name)(spark, sources[dataset]), sources[dataset], name
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["inputs"])
        for item in request.session.items
        if item.originalname == "test_query_matches_its_definition"
    ]
    executor = ThreadPoolExecutor(6)
    yield {case: executor.submit(compare, *case) for case in selected_cases}
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_return_no_rows_for_empty_tables(spark, empty_source, name):
    assert getattr(queries, name)(spark, empty_source).collect() == []
