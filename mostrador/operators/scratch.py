"""Materialize reused intermediate results in scratch storage and clean them up afterwards."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from mostrador.session import NO_SUCCESS_FILE_CONF, scratch_path

_SCRATCH_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_ACTIVE_SCOPES: ContextVar[tuple[list[DataFrame], ...]] = ContextVar(
    "open_lists", default=()
)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in shared scratch storage and return a DataFrame that reads them back.

    Unlike caching, this truncates the lineage and survives executor loss, and downstream joins are
    planned with the actual size of the result.
    """
    path = scratch_path(rows.sparkSession, "table")
    rows.write.options(**NO_SUCCESS_FILE_CONF).parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _SCRATCH_DIRS[materialized_df] = path
    for scope in _ACTIVE_SCOPES.get():
        scope.append(materialized_df)
    return materialized_df


@contextmanager
def stored_steps() -> Iterator[list[DataFrame]]:
    """Track the DataFrames this thread materializes in the block, to `release` once downstream results are written."""
    scope: list[DataFrame] = []
    token = _ACTIVE_SCOPES.set((*_ACTIVE_SCOPES.get(), scope))
    try:
        yield scope
    finally:
        _ACTIVE_SCOPES.reset(token)


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of `materialize` results that will not be read again. Other DataFrames are ignored.

    A loop that releases each iteration's result after materializing the next only ever needs space for two.
    """
    for df in dfs:
        if path := _SCRATCH_DIRS.pop(df, None):
            spark = df.sparkSession
            hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )
