"""Test helpers for collecting and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame, SparkSession

from mostrador.crosscheck import prepend_model_ctes
from mostrador.entities import ENTITIES


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps as naive UTC datetimes."""

    def strip_timezone(value: object) -> object:
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    columns = [
        map(strip_timezone, column.to_pylist()) for column in df.toArrow().columns
    ]
    return sorted(
        zip(*columns, strict=True),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, including duplicates, ignoring order and comparing floats with a tolerance."""
    assert len(actual) == len(expected)
    float_indices = {
        index
        for row in expected
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def non_float_key(row: tuple) -> list:
        return [
            (value is not None, value)
            for index, value in enumerate(row)
            if index not in float_indices
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=non_float_key),
        sorted(expected, key=non_float_key),
        strict=True,
    ):
        assert non_float_key(actual_row) == non_float_key(expected_row)
        for index in float_indices:
            if actual_row[index] is None or expected_row[index] is None:
                assert actual_row[index] is expected_row[index], (
                    actual_row,
                    expected_row,
                )
            else:
                assert math.isclose(
                    actual_row[index], expected_row[index], rel_tol=1e-9, abs_tol=1e-9
                ), (actual_row, expected_row)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for table in ("archivos", *(entity.raw_name for entity in ENTITIES)):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def query_model(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement against the model's layers and return its rows."""
    return connect_duckdb(data_dir).sql(prepend_model_ctes(statement)).fetchall()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session config."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
