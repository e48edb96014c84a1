"""DataFrame helpers for reading corpus tables, materializing intermediate results and adding columns to any schema."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators.joins import lookup_join
from mostrador.operators.scratch import materialize, release, stored_steps
from mostrador.session import configure

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session for long texts and read the Parquet table `name` from `data_dir`."""
    return configure_session(spark).read.parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library defaults and, unless already set, limit Arrow batch bytes to keep long-text batches small."""
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "8m")
    return configure(spark)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared scratch storage and immediately clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_value)


def materialize_and_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute`, then release any intermediate results it materialized."""
    with stored_steps() as intermediates:
        df = compute()
    result_df = stored(df)
    release(*intermediates)
    return result_df


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_digest() -> Column:
    """Return a non-null, 16-byte MD5 digest that identifies a row by its `doc_id` and `text`."""
    return F.unhex(
        F.md5(
            F.concat(
                F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
                F.lit(":"),
                text_or_empty(),
            )
        )
    )


def with_struct_fields(
    rows: DataFrame, struct_expr: Column, **derived_columns
) -> DataFrame:
    """Add a column for each field of `struct_expr` or, if given, for each `derived_columns` function applied to it."""
    struct_col = temp_column_name()
    rows = rows.withColumn(struct_col, struct_expr)
    extractors = derived_columns or {
        field: lambda struct, field=field: struct[field]
        for field in rows.schema[struct_col].dataType.names
    }
    return rows.withColumns(
        {field: extract(F.col(struct_col)) for field, extract in extractors.items()}
    ).drop(struct_col)


def left_join_as_struct(
    rows: DataFrame, keys: Mapping[str, Column], table: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join `table` to `rows` as a single, uniquely named struct column to avoid column name collisions.

    `table` must have one row per join key. `keys` maps its key columns to expressions over `rows`, and the join is
    null-safe. Returns the joined DataFrame and the name of the struct column.
    """
    key_aliases = {key: temp_column_name() for key in keys}
    struct_col = temp_column_name()
    lookup_df = table.select(
        *(F.col(key).alias(name) for key, name in key_aliases.items()),
        F.struct("*").alias(struct_col),
    )
    keyed_df = rows.withColumns({key_aliases[key]: expr for key, expr in keys.items()})
    return (
        lookup_join(
            keyed_df, lookup_df, list(key_aliases.values()), "left", nulls_match=True
        ).drop(*key_aliases.values()),
        struct_col,
    )


def block_count(row_count: Column, block_size: int) -> Column:
    """Return the number of blocks of about `block_size` rows needed for `row_count` rows, with a minimum of one."""
    return F.greatest(F.ceil(row_count / block_size), F.lit(1)).cast("int")
