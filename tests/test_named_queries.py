"""Compare every named query that has an exact result with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from ordermart.plans import estimates
from ordermart.plans.catalog import named_queries
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    run_sql,
    settings,
    collect_tuples,
)

QUERIES = named_queries()
EXACT_QUERY_NAMES = [
    name for name, query in QUERIES.items() if query.__module__ != estimates.__name__
]
# Physical plan nodes that run outside the JVM or compare all pairs of rows.
UNSCALABLE_OPERATORS = (
    "EvalPython",
    "InPandas",
    "InArrow",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)


def check(session, name, data_dir, has_rows):
    query = QUERIES[name]
    expected = run_sql(
        data_dir, getattr(import_module(f"{query.__module__}_sql"), name.upper())
    )
    result_df = query(session, data_dir)
    actual = result_df.toArrow()
    if name == "fact_sales_build":
        keys = [key for (key,) in collect_tuples(actual, "fact_sales_id")]
        assert len(set(keys)) == len(keys) and all(key > 0 for key in keys)
        actual = actual.drop_columns("fact_sales_id")
    assert_same_rows(actual, expected)
    assert actual.num_rows > 0 or not has_rows
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert [node for node in UNSCALABLE_OPERATORS if node in plan] == []


@pytest.fixture(scope="module", params=["realistic", "awkward", "empty"])
def checks(request, spark, data_root, awkward_dir, empty_dir):
    """Check the selected queries concurrently on one dataset and yield futures by query name."""
    data_dir, conf_overrides = {
        "realistic": (str(data_root / "sf0.001"), {}),
        "awkward": (awkward_dir, CLUSTER_LIKE_SETTINGS),
        "empty": (empty_dir, {}),
    }[request.param]
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["checks"] == request.param
    }
    with settings(spark, conf_overrides), ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                check, spark, name, data_dir, has_rows=data_dir != empty_dir
            )
            for name in sorted(selected_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_query_matches_reference_sql(checks, name):
    checks[name].result()
