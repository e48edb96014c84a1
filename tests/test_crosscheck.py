"""Cross-check every function that has a SQL equivalent against DuckDB on sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from mostrador.catalogue import discover_runnable_functions
from mostrador.crosscheck import crosscheck_sql
from tests.compare import assert_same_rows, connect_duckdb, collect_sorted_rows

FUNCTIONS = discover_runnable_functions()
FUNCTIONS_WITH_SQL = [
    name for name, function in FUNCTIONS.items() if crosscheck_sql(function)
]
DUCKDB_TO_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def to_spark_type(duckdb_type: object) -> str:
    name = str(duckdb_type).lower()
    return DUCKDB_TO_SPARK_TYPES.get(name, name)


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected test case. Small jobs spend most of their time waiting, so run them concurrently."""

    def run_case(data_dir, name):
        df = FUNCTIONS[name](spark, data_dir)
        return df.dtypes, collect_sorted_rows(df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["data"], case["name"]): pool.submit(
            run_case, request.getfixturevalue(case["data"]), case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", FUNCTIONS_WITH_SQL)
@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_result_matches_duckdb(request, results, data, name):
    expected = connect_duckdb(request.getfixturevalue(data)).sql(
        crosscheck_sql(FUNCTIONS[name])
    )
    dtypes, rows = results[data, name].result()
    assert dtypes == [
        (column, to_spark_type(dtype))
        for column, dtype in zip(expected.columns, expected.types, strict=True)
    ]
    assert_same_rows(rows, expected.fetchall())
