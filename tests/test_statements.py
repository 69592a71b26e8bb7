"""Tests that each query returns the same rows as its reference SQL statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, run_sql
from tillbook.catalog import discover_queries
from tillbook.statements import has_statement, load_statement

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if has_statement(query)
}
# These queries round sums of doubles to six decimal places, so summation order can change the last digit.
ROUNDED_QUERIES = ("price_volume_bridge", "sales_trend_fit")


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since one query on tables this small leaves most cores idle."""

    def run_query(name: str, data_dir: str):
        return QUERIES_WITH_SQL[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(spark.sparkContext.defaultParallelism)
    yield {
        (case["tables"], case["name"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, request, tables, name):
    expected = run_sql(
        load_statement(QUERIES_WITH_SQL[name]), request.getfixturevalue(tables)
    )
    assert_same_rows(
        results[tables, name].result(),
        expected,
        atol=1.5e-6 if name in ROUNDED_QUERIES else 1e-9,
    )
