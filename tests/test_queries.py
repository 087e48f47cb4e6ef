"""Compare each query with its reference SQL on realistic, edge-case (split keys) and empty data."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyrail.queries.catalog import QUERIES
from tests.odd_tables import EdgeCaseTables
from tests.support import assert_same_rows, make_store, explain_plan, run_sql

CASES = [(tables, name) for tables in ("realistic", "odd", "empty") for name in QUERIES]


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    tables = EdgeCaseTables(seed=1).tables()
    make_store(spark, edge_case_dir, **tables)
    make_store(spark, empty_dir, **dict.fromkeys(tables, []))
    return {"realistic": data_root / "sf0.01", "odd": edge_case_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, folders, spark, splitting_spark):
    """Run the selected cases concurrently, since one small query cannot saturate the cores."""

    def run_query(tables, name):
        session = splitting_spark if tables == "odd" else spark
        result_df = QUERIES[name].run(session, str(folders[tables]))
        assert not re.search(
            "Cartesian|NestedLoop|BatchEvalPython", explain_plan(result_df)
        )
        return result_df.toArrow()

    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(results, folders, tables, name):
    actual = results[tables, name].result()
    assert actual.num_rows or tables == "empty"
    if QUERIES[name].sql:
        assert_same_rows(actual, run_sql(folders[tables], QUERIES[name].sql))
