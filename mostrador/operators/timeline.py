"""Operators on time-ordered rows.

A window partitioned by key alone would send a hot key to a single task. To avoid that skew, these
operators work within each day first and then across days, so a task only handles one day of a key's
rows, or a few rows for each of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.text import sql_name
from mostrador.operators.joins import lookup_join
from mostrador.operators.pruning import any_of, coalesce_ranges
from mostrador.operators.versions import get_latest_versions


def with_age_days(
    df: DataFrame, date_col: str, output_col: str = "age", latest: str | None = None
) -> DataFrame:
    """Add the number of days from each row's `date_col` to the overall maximum of `latest` (default: `date_col`).

    The input is scanned twice, so it should be materialized.
    """
    return df.withColumn(
        output_col, F.datediff(df.agg(F.max(latest or date_col)).scalar(), date_col)
    )


def with_lag(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add `output_col` with the `value_col` of the key's previous row in time, or its next row if `descending`.

    Timestamps must be non-null and unique within a key.
    """
    sort_order = F.desc(time_col) if descending else F.asc(time_col)
    day = F.to_date(time_col)
    intraday_window = Window.partitionBy(key, day).orderBy(sort_order)
    df = df.withColumns(
        {
            "_opens_day": F.lag(time_col).over(intraday_window).isNull(),
            "_closes_day": F.lead(time_col).over(intraday_window).isNull(),
            output_col: F.lag(value_col).over(intraday_window),
        }
    )
    # Only the first and last rows of each day share a per-key partition; the rest stay partitioned by day.
    cross_day_window = Window.partitionBy(
        key, F.when(~F.col("_opens_day") & ~F.col("_closes_day"), day)
    ).orderBy(sort_order)
    lag_value = F.when(
        F.col("_opens_day"), F.lag(value_col).over(cross_day_window)
    ).otherwise(F.col(output_col))
    return df.withColumn(output_col, lag_value).drop("_opens_day", "_closes_day")


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add `value_col` from the key's latest version on or before each row's `date_col`, or null if there is none.

    Versions with a null `time_col` are ignored. Ties are broken by the greatest values in the remaining columns.
    """
    dated_versions = versions.filter(F.col(time_col).isNotNull()).withColumn(
        date_col, F.to_date(time_col)
    )
    daily_versions = get_latest_versions(
        dated_versions, key, date_col, by=time_col
    ).select(key, date_col, F.struct(value_col).alias("_version"))
    timeline = daily_versions.unionByName(
        df.select(key, date_col), allowMissingColumns=True
    )
    effective_values = (
        timeline.groupBy(key, date_col)
        .agg(F.max("_version").alias("_version"))
        .select(
            key,
            date_col,
            F.last("_version", True)
            .over(Window.partitionBy(key).orderBy(date_col))[value_col]
            .alias(value_col),
        )
    )
    return lookup_join(df, effective_values, [key, date_col], "left")


def merge_periods(
    periods: DataFrame, key: str, max_gap_days: int, measure_col: str
) -> DataFrame:
    """Merge each key's periods (`first_day`, `last_day`) that overlap or are at most `max_gap_days` apart.

    `measure_col` is summed over the merged periods.
    """
    agg_exprs = [
        F.max("last_day").alias("last_day"),
        F.sum(measure_col).alias(measure_col),
    ]
    key_window = Window.partitionBy(key).orderBy("first_day")
    prev_max_end = F.max("last_day").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.groupBy(key, "first_day")
        .agg(*agg_exprs)
        .withColumn(
            "_opens",
            prev_max_end.isNull()
            | (F.datediff("first_day", prev_max_end) > max_gap_days),
        )
        .withColumn("_run", F.count_if("_opens").over(key_window))
        .groupBy(key, "_run")
        .agg(F.min("first_day").alias("first_day"), *agg_exprs)
        .drop("_run")
    )


def collect_epoch_days(df: DataFrame, time_col: str) -> set[int | None]:
    """Collect the distinct epoch days of `time_col`, with None for nulls. One value per day keeps the result small."""
    return {
        row[0]
        for row in df.select(F.unix_date(F.to_date(time_col))).distinct().collect()
    }


def build_date_predicate(
    time_col: str, epoch_days: set[int | None], margin_days: int = 0
) -> str:
    """Build a SQL predicate that matches at least the rows whose `time_col` is within `margin_days` of `epoch_days`.

    The days are coalesced into a few literal ranges, so Parquet predicate pushdown can skip history
    that a small delivery cannot affect.
    """
    column = sql_name(time_col)
    conditions = [
        f"({column} >= date_from_unix_date({start_day - margin_days}) "
        f"AND {column} < date_from_unix_date({end_day + margin_days + 1}))"
        for start_day, end_day in coalesce_ranges(
            [(day, day) for day in sorted(epoch_days - {None})]
        )
    ]
    if None in epoch_days:
        conditions.append(f"{column} IS NULL")
    return any_of(conditions)


def prune_by_date(
    stored_df: DataFrame, incoming_df: DataFrame, time_col: str, margin_days: int = 0
) -> DataFrame:
    """Filter `stored_df` to the rows whose `time_col` may be within `margin_days` of a date in `incoming_df`."""
    return stored_df.filter(
        build_date_predicate(
            time_col, collect_epoch_days(incoming_df, time_col), margin_days
        )
    )
