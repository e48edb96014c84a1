"""Joins that tolerate key skew on the left side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.functions.text import sql_name

SALT_BUCKETS = 64


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `lookup_df` to `df` on same-named join keys, keeping the key columns of `df`.

    There is no broadcast hint: Spark broadcasts a side when it is small enough. Otherwise adaptive
    query execution splits skewed partitions across tasks, but only if both sides come directly
    from a shuffle introduced for the join. A `lookup_df` that was just grouped by the key would
    reuse its partitioning, leaving the hot key in one task. Joining on `greatest(key, key)`,
    which equals the key, forces the required shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{position}" for position, key in enumerate(keys)}
    operator = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{sql_name(key)} {operator} greatest({alias}, {alias})"
        for key, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def salted_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` whose key is not in `keys`, tolerating hot keys and heavy duplication.

    Rows are deduplicated first, then salted into `SALT_BUCKETS` buckets. `keys` is replicated to every bucket.
    """
    salted = df.distinct().withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), F.lit(SALT_BUCKETS))
    )
    replicated_keys = keys.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return lookup_join(
        salted, replicated_keys, replicated_keys.columns, "left_anti"
    ).drop("_salt")
