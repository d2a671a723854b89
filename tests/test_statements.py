"""Compare each built-in query with its reference SQL on the sample data."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tapehouse.cli import get_builtin_queries
from tapehouse.plans.sql import has_statement
from tests.compare import assert_same_rows, run_named_statement

QUERIES = {
    name: query for name, query in get_builtin_queries().items() if has_statement(name)
}


@pytest.fixture(scope="module")
def results(spark, sample_dir, request):
    """Yield a future per selected query. Queries run concurrently because planning dominates on small data."""

    def run_query(name):
        return QUERIES[name](spark, sample_dir).toArrow()

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(inheritable_thread_target(spark)(run_query), name)
            for name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, sample_dir, name):
    expected = run_named_statement(sample_dir, name)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)
