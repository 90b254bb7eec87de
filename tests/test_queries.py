"""Compare each query with its reference SQL on sample, edge-case and empty datasets."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from itertools import groupby
from pkgutil import iter_modules

import pytest

from packhouse import queries
from packhouse.queries import dimensions
from tests.support import assert_same_rows, records, run_sql

MODULES = [
    import_module(f"{queries.__name__}.{module_info.name}")
    for module_info in iter_modules(queries.__path__)
]

QUERY_SQL_CASES = [
    pytest.param(query, sql, id=name)
    for module in MODULES
    for name, query in vars(module).items()
    if callable(query) and (sql := vars(module).get(f"{name.upper()}_SQL"))
]


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, folder, request) -> Iterator[Callable[[Callable], list[dict]]]:
    """Run all selected tests' queries concurrently, since a single query on small data leaves most cores idle."""
    tests = (test for test in request.session.items if "result_of" in test.fixturenames)
    dataset_tests = (
        test
        for test in tests
        if request.getfixturevalue(test.callspec.params["folder"]) == folder
    )
    selected_queries = dict.fromkeys(
        test.callspec.params["query"] for test in dataset_tests
    )

    def run_query(query: Callable) -> list[dict]:
        return records(query(spark.newSession(), folder))

    pool = ThreadPoolExecutor(max_workers=8)
    futures = {query: pool.submit(run_query, query) for query in selected_queries}
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_query_matches_reference_sql(result_of, folder, query, sql):
    assert_same_rows(result_of(query), run_sql(folder, sql))


@pytest.mark.parametrize(
    ("query", "sql", "surrogate_key"),
    [
        (
            dimensions.dim_customers_initial,
            dimensions.INITIAL_CUSTOMER_VERSIONS_SQL,
            "customer_sk",
        ),
        (
            dimensions.dim_employees_initial,
            dimensions.INITIAL_EMPLOYEE_VERSIONS_SQL,
            "employee_sk",
        ),
        (
            dimensions.dim_customers_scd2,
            dimensions.CUSTOMER_VERSIONS_SQL,
            "customer_sk",
        ),
        (
            dimensions.dim_employees_scd2,
            dimensions.EMPLOYEE_VERSIONS_SQL,
            "employee_sk",
        ),
    ],
    ids=["first_customers", "first_employees", "customer_history", "employee_history"],
)
def test_dimension_matches_reference_sql_and_has_unique_surrogate_keys(
    result_of, folder, query, sql, surrogate_key
):
    versions = result_of(query)
    surrogate_keys = [version.pop(surrogate_key) for version in versions]
    assert None not in surrogate_keys
    assert len(set(surrogate_keys)) == len(surrogate_keys)
    assert_same_rows(versions, run_sql(folder, sql))
