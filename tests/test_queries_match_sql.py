"""Check that each query with DuckDB reference SQL returns the same result and has a scalable physical plan."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from typing import NamedTuple

import pyarrow as pa
import pytest

from dunlake.catalog import AREAS, get_all_queries, get_area_queries
from tests.support import assert_same_table, run_sql

STATEMENTS = {
    name: getattr(import_module(f"{area}.sql"), name.upper())
    for area in AREAS
    for name in get_area_queries(area)
    if find_spec(f"{area}.sql") and hasattr(import_module(f"{area}.sql"), name.upper())
}

# Maps each data directory fixture to the Spark session fixture that reads it.
SESSIONS = {"sample_dir": "spark", "awkward_dir": "spread_spark", "empty_dir": "spark"}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


class QueryResult(NamedTuple):
    found: pa.Table
    expected: pa.Table
    plan: str


@pytest.fixture(scope="module", params=SESSIONS)
def outcomes(request: pytest.FixtureRequest) -> Iterator[dict[str, Future]]:
    """Yield a future per selected query. Queries run concurrently because each alone leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    session = request.getfixturevalue(SESSIONS[request.param])

    def run_query(name: str) -> QueryResult:
        df = get_all_queries()[name](session, data_dir)
        return QueryResult(
            df.toArrow(),
            run_sql(data_dir, STATEMENTS[name]),
            str(df._jdf.queryExecution().sparkPlan()),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_sql
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            case["name"]: pool.submit(run_query, case["name"])
            for case in cases
            if case["outcomes"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(request, outcomes, name):
    actual, expected, plan = outcomes[name].result()
    assert_same_table(actual, expected)
    assert (
        expected.num_rows > 0 or request.node.callspec.params["outcomes"] == "empty_dir"
    )
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def test_only_approximate_and_ml_queries_lack_reference_sql():
    assert set(get_all_queries()) - set(STATEMENTS) == {
        "approx_debt_quantiles",
        "approx_dialer_reach",
        "similar_debtor_names",
        "call_answer_model",
        "payment_propensity",
        "debtor_segments",
        "discount_uplift",
    }
