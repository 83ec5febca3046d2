"""Compare each query with its reference SQL on sample data with extra data quality issues."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from galeworks.operators import skew
from tests.stated_results import REFERENCE_SQL
from tests.support import assert_same_rows, run_sql, get_selected_param_values


@pytest.fixture(scope="module")
def results(request, spark, rough_data):
    """Yield a future per selected query. They run concurrently, as none saturates a CPU alone.

    The hot key threshold is lowered to exercise the plans for skewed data.
    """

    def run_query(query):
        result_df = query(spark, rough_data)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(skew, "MIN_HOT_ROWS", 10)
        yield {
            query: pool.submit(run_query, query)
            for query in get_selected_param_values(request, "query")
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_and_avoids_expensive_operators(
    results, rough_data, query
):
    expected = run_sql(REFERENCE_SQL[query], rough_data)
    actual, plan = results[query].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan
