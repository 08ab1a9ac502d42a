"""Tests that each query with a plain SQL equivalent returns the same result as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from framewise.catalog import all_queries
from framewise.plain_sql import load_plain_sql
from tests.comparing import assert_tables_equal, physical_plan, recorded_plans, run_sql

QUERIES = {
    name: query for name, query in all_queries().items() if load_plain_sql(query)
}

# Physical operators that do not scale to large datasets.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons in a thread pool, since each one leaves most cores idle."""

    def compare(name: str) -> None:
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        result = QUERIES[name](session, data_dir)
        expected = run_sql(load_plain_sql(QUERIES[name]), data_dir)
        assert len(expected) > 0
        assert_tables_equal(result, expected)
        all_plans = "".join([physical_plan(result), *plans[session]])
        assert not [
            operator for operator in UNSCALABLE_OPERATORS if operator in all_plans
        ]

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    with recorded_plans() as plans, ThreadPoolExecutor(4) as pool:
        query_names = (test.callspec.params["name"] for test in selected_tests)
        yield {name: pool.submit(compare, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_plain_sql(comparisons, name):
    comparisons[name].result()
