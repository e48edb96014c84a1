"""Approximate reports based on sketches, whose size is independent of data volume."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.entities import LINES
from mostrador.operators.joins import lookup_join
from mostrador.operators.scratch import materialize
from mostrador.plans.model import ModelSource, open_model
from mostrador.sources.tables import TableSpec, store
from mostrador.sources.warehouse import Warehouse

# 2**14 entries give a standard error of 0.8%, and exact or near-exact counts at lower cardinalities.
SKETCH_BITS = 14
TRAILING_DAYS = (30, 90)
PERCENTILES = (50, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Minimum share of rows for a product to be reported. The count error is below 0.05% of all rows.
HEAVY_HITTER_SHARE = 0.004
MAX_TRACKED_PRODUCTS = 10_000
SKETCH_GROUPS = 64

DAILY_BUYERS = TableSpec(
    "gold",
    "compradores_diarios",
    "A HyperLogLog sketch of each calendar day's buyers; null if there were none",
    {"fecha": "date", "buyers": "binary"},
)


def approx_monthly_buyers(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Estimate distinct buyers and products per month and channel.

    A theta sketch keeps the smallest hashes, so the estimates do not depend on row order.
    """

    def estimate_distinct(column: str) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(column, SKETCH_BITS))

    return (
        open_model(spark, source)
        .sales()
        .groupBy("anio", "mes", "canal_venta")
        .agg(
            F.count("*").alias("sale_count"),
            estimate_distinct("customer_key").alias("buyers"),
            estimate_distinct("product_key").alias("products"),
        )
    )


def estimate_rolling_buyers(daily_buyers: DataFrame) -> DataFrame:
    """Estimate distinct buyers over the trailing windows ending on each date in a `DAILY_BUYERS` table."""

    def estimate_buyers(window_days: int) -> Column:
        merged_sketch = F.hll_union_agg(
            F.when(F.col("age") < window_days, F.col("buyers"))
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"buyers_{window_days}d")

    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(max(TRAILING_DAYS) - 1)))
    return (
        daily_buyers.repartitionByRange(
            daily_buyers.sparkSession.sparkContext.defaultParallelism, "fecha"
        )
        .withColumn("age", day_offsets)
        .groupBy(F.date_add("fecha", "age").alias("fecha"))
        .agg(F.min("age").alias("youngest"), *map(estimate_buyers, TRAILING_DAYS))
        .filter("youngest = 0")
        .drop("youngest")
    )


def approx_rolling_buyers(
    spark: SparkSession, source: ModelSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store one HLL sketch of buyers per day, then estimate rolling 30- and 90-day buyers from the sketches alone."""
    model = open_model(spark, source)
    sketches = (
        model.sales()
        .groupBy("fecha")
        .agg(F.hll_sketch_agg("customer_key", SKETCH_BITS).alias("buyers"))
    )
    return estimate_rolling_buyers(
        store(model.calendar().join(sketches, "fecha", "left"), DAILY_BUYERS, warehouse)
    )


def approx_amount_quantiles(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Estimate median and tail percentiles of line amounts per category and year. Each result is an observed amount.

    The sketch stores doubles, which lose cent precision on very large amounts. One extra aggregation recovers the
    decimal value: it counts the amounts below each estimate, then selects by rank among the few that round to it.
    """
    group_cols = ["categoria", "anio"]
    sales = materialize(
        open_model(spark, source).sales().select(*group_cols, "monto_total")
    )
    amount_double = F.col("monto_total").cast("double")
    quantiles = F.percentile_approx(
        amount_double, [percent / 100 for percent in PERCENTILES], QUANTILE_ACCURACY
    )
    estimates = materialize(
        sales.groupBy(*group_cols).agg(
            F.count("*").alias("sale_count"), quantiles.alias("estimates")
        )
    )

    df = lookup_join(sales, estimates, group_cols, nulls_match=True)
    df = df.select("*", F.posexplode("estimates").alias("index", "estimate"))
    df = df.withColumn("percentile", F.lit(list(PERCENTILES))[F.col("index")]).filter(
        amount_double <= F.col("estimate")
    )
    keys = [*group_cols, "percentile", "sale_count"]
    counts = df.groupBy(
        *keys,
        F.when(amount_double == F.col("estimate"), F.col("monto_total")).alias(
            "amount"
        ),
    ).count()
    counts = counts.withColumn(
        "reach", F.sum("count").over(Window.partitionBy(*keys).orderBy("amount"))
    )
    amount_at_rank = F.min(
        F.when(F.expr("reach * 100 >= sale_count * percentile"), F.col("amount"))
    )
    return counts.groupBy(*keys).agg(
        F.coalesce(amount_at_rank, F.max("amount")).alias("amount")
    )


def approx_heavy_products(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Find heavy-hitter products in the raw order-line feed, including duplicate and invalid lines.

    Product ids are hashed into buckets. In a single pass, each task builds one frequent-items sketch per bucket,
    so the sketches can be merged in parallel.
    """
    products = (
        LINES.typed(open_model(spark, source).raw(LINES)).select("product_id").dropna()
    )
    top_items = F.expr(
        f"approx_top_k(product_id, {math.ceil(1 / HEAVY_HITTER_SHARE)}, {MAX_TRACKED_PRODUCTS})"
    )
    return (
        products.groupBy(F.pmod(F.xxhash64("product_id"), F.lit(SKETCH_GROUPS)))
        .agg(top_items.alias("heaviest"), F.count("*").alias("rows"))
        .withColumn("total_rows", F.sum("rows").over(Window.partitionBy()))
        .select(F.inline("heaviest"), "total_rows")
        .filter(F.col("count") >= HEAVY_HITTER_SHARE * F.col("total_rows"))
        .selectExpr("item AS product_id", "count AS estimated_rows", "total_rows")
    )
