"""Check each query against its reference SQL, where one exists."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from payatlas.cli import QUERIES
from tests.support import assert_same_table, run_duckdb_query


def _get_statement(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


@pytest.fixture(scope="module")
def runs(market, request):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name):
        result_df = QUERIES[name](market.spark, market.folder)
        return result_df, result_df.toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", list(filter(_get_statement, QUERIES)))
def test_query_matches_reference_sql_with_equi_joins_and_no_python_udfs(
    market, runs, name, capsys
):
    result_df, arrow_table = runs[name].result()
    assert arrow_table.num_rows > 0
    assert_same_table(
        arrow_table, run_duckdb_query(_get_statement(name), market.folder)
    )

    result_df.explain()
    plan = capsys.readouterr().out
    assert not [
        node for node in ("Cartesian", "NestedLoop", "EvalPython") if node in plan
    ]
