"""Tests that each query with reference SQL returns the same columns, types and rows as that SQL."""

import importlib
import pkgutil
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

import axlewatch.queries
from tests.comparison import assert_same_rows, run_sql


def iter_sql_queries() -> Iterator:
    for module_info in pkgutil.iter_modules(
        axlewatch.queries.__path__, "axlewatch.queries."
    ):
        members = vars(importlib.import_module(module_info.name))
        for name, query in members.items():
            if callable(query) and (statement := members.get(f"{name.upper()}_SQL")):
                yield pytest.param(query, statement, id=name)


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[str, Future]]:
    """Run the selected tests' Spark queries concurrently, since one query leaves cores idle."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    params_by_test = {item.name: item.callspec.params for item in selected_tests}
    yield {
        name: pool.submit(
            run_query, params["query"], request.getfixturevalue(params["tables"])
        )
        for name, params in params_by_test.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["fleet_dir", "awkward_dir"])
@pytest.mark.parametrize(("query", "statement"), list(iter_sql_queries()))
def test_query_matches_reference_sql(request, results, query, statement, tables):
    expected = run_sql(statement, request.getfixturevalue(tables))
    assert_same_rows(results[request.node.name].result(), expected)
