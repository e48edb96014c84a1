"""Deduplication, record versioning and change detection.

These operators use aggregations rather than windows or anti-joins. Partial aggregation therefore combines
any number of duplicates before the shuffle, and comparisons are null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.text import sql_name

CHANGE_COLUMN = "_change"


def _version(df: DataFrame, keys: Sequence[str], by: str) -> Column:
    sort_columns = (
        sql_name(name) for name in dict.fromkeys([by, *df.columns]) if name not in keys
    )
    return F.expr(f"struct({', '.join(sort_columns)})")


def _unpack_version_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [
        ("" if name in keys else "_version.") + sql_name(name) for name in df.columns
    ]


def get_latest_versions(
    df: DataFrame, *keys: str, by: str = "audit_timestamp"
) -> DataFrame:
    """Return the row with the greatest `by` for each key.

    Ties are broken by the greatest values in the remaining columns, in column order and with nulls
    lowest, so the result does not depend on the order in which the versions arrived.
    """
    latest_df = df.groupBy(*keys).agg(F.max(_version(df, keys, by)).alias("_version"))
    return latest_df.selectExpr(*_unpack_version_columns(df, keys))


def compute_version_changes(
    stored_df: DataFrame, incoming_df: DataFrame, key: str, by: str = "audit_timestamp"
) -> DataFrame:
    """Return the `difference` from upserting `incoming_df` into the latest versions in `stored_df`, in a single pass."""
    combined_df = stored_df.withColumn("_is_stored", F.lit(True)).unionByName(
        incoming_df.withColumn("_is_stored", F.lit(False))
    )
    version = _version(stored_df, [key], by)
    version_pairs = combined_df.groupBy(key).agg(
        F.max(F.when(F.col("_is_stored"), version)).alias("old"),
        F.max(version).alias("new"),
    )
    changed_pairs = version_pairs.filter("old IS DISTINCT FROM new")
    changes = changed_pairs.selectExpr(
        sql_name(key), f"stack(2, old, -1, new, 1) AS (_version, {CHANGE_COLUMN})"
    )
    return changes.filter("_version IS NOT NULL").selectExpr(
        *_unpack_version_columns(stored_df, [key]), CHANGE_COLUMN
    )


def find_new_rows(df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` that are not in `seen_df`, using a single shuffle."""
    combined_df = df.withColumn("_seen", F.lit(False)).unionByName(
        seen_df.withColumn("_seen", F.lit(True))
    )
    return (
        combined_df.groupBy(*df.columns)
        .agg(F.bool_or("_seen").alias("_seen"))
        .filter("NOT _seen")
        .drop("_seen")
    )


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Sum the inserts (`_change` +1) and deletes (-1) of identical rows, and drop rows that net to zero."""
    columns = [name for name in changes.columns if name != CHANGE_COLUMN]
    return (
        changes.groupBy(*columns)
        .agg(F.sum(CHANGE_COLUMN).cast("int").alias(CHANGE_COLUMN))
        .filter(F.col(CHANGE_COLUMN) != 0)
    )


def difference(
    before: DataFrame, after: DataFrame, are_disjoint: bool = False
) -> DataFrame:
    """Return the deletes and inserts that turn `before` into `after`. An update is a delete plus an insert.

    Set `are_disjoint` if the inputs are known to share no rows, for example when one is empty. Nothing can cancel
    out in that case, so the shuffle is skipped and each duplicate row is emitted as a separate change.
    """
    changes = after.withColumn(CHANGE_COLUMN, F.lit(1)).unionByName(
        before.withColumn(CHANGE_COLUMN, F.lit(-1))
    )
    return changes if are_disjoint else compute_net_changes(changes)
