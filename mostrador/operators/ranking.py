"""Rankings, running totals and exact percentiles that avoid sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.operators.joins import lookup_join
from mostrador.operators.scratch import materialize


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the first `k` rows by `order_by`, with a 1-based `position`. Each task emits only its local top `k`."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], k: int, *order_by: Column | str
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `position`.

    Spark also applies the row number limit before the shuffle, so each input partition
    contributes at most `k` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """For each measure, add its inclusive running total as `<name>` and its group total as `<name>_total`.

    `order_by` must have no ties within a group. Rows are range-partitioned into roughly equal parts;
    each partition computes a local running total, offset by the totals of the preceding partitions.
    """
    # Range boundaries are sampled, so materialize the result to keep them identical across both reads.
    ranged_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*group_by, "_range"]

    group_window = Window.partitionBy(*group_by or [F.lit(0)])
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_sums = ranged_df.groupBy(*range_keys).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    offsets = range_sums.select(
        *range_keys,
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"_{name}_offset"
            )
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )

    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = ranged_df.withColumns(
        {
            name: F.sum(measure).over(running_window)
            for name, measure in measures.items()
        }
    )
    return (
        lookup_join(local_sums, offsets, range_keys, nulls_match=True)
        .withColumns(
            {name: F.col(name) + F.col(f"_{name}_offset") for name in measures}
        )
        .drop("_range", *(f"_{name}_offset" for name in measures))
    )


def exact_percentiles(
    df: DataFrame, group_by: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return each group's size `n` and nearest-rank percentiles `p<percent>`, at rank ceil(percent * n / 100)."""
    frequencies = df.groupBy(*group_by, value_col).agg(F.count("*").alias("_copies"))
    positions = with_running_totals(
        frequencies, group_by, [value_col], {"_position": F.col("_copies")}
    )
    conditions = {
        percent: F.col("_position") * 100 >= F.col("_position_total") * percent
        for percent in percents
    }
    return positions.groupBy(*group_by).agg(
        F.max("_position_total").alias("n"),
        *(
            F.min(F.when(condition, F.col(value_col))).alias(f"p{percent}")
            for percent, condition in conditions.items()
        ),
    )
