"""Tests that named queries match their SQL definitions and handle empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from erario.registry import all_queries
from erario.sql_definitions import has_sql_definition, build_sql_definition
from tests.support.compare import assert_same_table, get_physical_plan, run_sql

QUERIES = all_queries()
QUADRATIC_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected test cases, run concurrently because each is too small to saturate the machine."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        result_df = QUERIES[name](spark, data_dir)
        plan = get_physical_plan(result_df)
        assert not [operator for operator in QUADRATIC_OPERATORS if operator in plan]
        return result_df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(8)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_definition(name)])
def test_query_matches_sql_definition(request, results, name, folder):
    assert_same_table(
        results[name, folder].result(),
        run_sql(build_sql_definition(name), request.getfixturevalue(folder)),
    )


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not has_sql_definition(name)]
)
def test_query_without_sql_definition_handles_empty_tables(results, name, folder):
    expected_row_counts = {"archive_manifest": 1, "archive_integrity_audit": 2}
    assert results[name, folder].result().num_rows == expected_row_counts.get(name, 0)
