"""Helpers for building star schema dimensions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_dimension(
    df: DataFrame, natural_key: str, surrogate_key: str, attributes: Iterable[str]
) -> DataFrame:
    """Build a dimension whose surrogate key copies the natural key, so it is stable across recomputations."""
    return df.select(F.col(natural_key).alias(surrogate_key), natural_key, *attributes)


def get_date_bounds(df: DataFrame, date_col: str) -> DataFrame:
    """Return a single row with `first_day` and `last_day`. Both are null if no row has a date."""
    return df.agg(F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day"))


def explode_date_range(bounds: DataFrame) -> DataFrame:
    """Explode the inclusive range from `first_day` to `last_day` into one row per `fecha`, dropping the bounds."""
    return bounds.withColumn(
        "fecha", F.explode(F.sequence("first_day", "last_day"))
    ).drop("first_day", "last_day")
