"""Cross-check every query that has an exact result against its DuckDB SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tickerloom.analytics import crosscheck as analytics
from tickerloom.cli import find_queries
from tickerloom.jobs import crosscheck as jobs
from tickerloom.plans import crosscheck as plans
from tickerloom.quality import crosscheck as quality
from tickerloom.streaming import crosscheck as streaming

QUERIES = find_queries()
STATEMENTS = {
    name: getattr(module, f"{name.upper()}_SQL")
    for name in QUERIES
    for module in (analytics, jobs, plans, quality, streaming)
    if hasattr(module, f"{name.upper()}_SQL")
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently, since each is too small to saturate the available cores.

    Each case gets its own SparkSession because jobs register the same names for different warehouses.
    """

    def run_comparison(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark.newSession(), data_dir), data_dir, STATEMENTS[name]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_comparison, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name", sorted(set(QUERIES) - set(STATEMENTS) - {"warehouse_maintenance"})
)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
