"""Product and category reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.entities import PRODUCTS
from mostrador.functions.money import (
    TOTAL_AMOUNT_TYPE,
    gross_amount,
    safe_divide,
    total,
)
from mostrador.operators.joins import lookup_join
from mostrador.operators.ranking import with_running_totals, top_k_per_group
from mostrador.operators.scratch import materialize
from mostrador.operators.timeline import with_age_days
from mostrador.plans.model import ModelSource, open_model

PRODUCT_HIERARCHY = ("categoria", "subcategoria", "proveedor")
# A product's class is determined by the cumulative sales percentage of the products ranked above it.
ABC_THRESHOLDS = {"A": 80, "B": 95}
RECENT_DAYS = 90


def _sales_aggregates() -> list[Column]:
    return [F.sum("cantidad").alias("unidades"), total("monto_total").alias("ventas")]


def category_sales_rollup(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Roll up sales by category, subcategory and supplier, with each row's share of its parent. Level 0 is the total."""
    products = (
        open_model(spark, source)
        .sales()
        .groupBy("product_key", *PRODUCT_HIERARCHY)
        .agg(*_sales_aggregates())
    )
    rollup = materialize(
        products.rollup(*PRODUCT_HIERARCHY).agg(
            (len(PRODUCT_HIERARCHY) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("unidades").alias("unidades"),
            total("ventas").alias("ventas"),
            F.count("*").alias("productos"),
        )
    )
    # A row joins to its parent on the hierarchy columns above its own level.
    join_keys = {
        f"above_{name}": F.when(F.col("level") > depth, F.col(name))
        for depth, name in enumerate(PRODUCT_HIERARCHY, 1)
    }
    parents = rollup.filter(F.col("level") < len(PRODUCT_HIERARCHY)).select(
        (F.col("level") + 1).alias("level"),
        *(F.col(name).alias(f"above_{name}") for name in PRODUCT_HIERARCHY),
        F.col("ventas").alias("parent_ventas"),
    )
    return lookup_join(
        rollup.withColumns(join_keys),
        parents,
        ["level", *join_keys],
        "left",
        nulls_match=True,
    ).select(
        "level",
        *PRODUCT_HIERARCHY,
        "unidades",
        "ventas",
        "productos",
        safe_divide("ventas", "parent_ventas").alias("parent_share"),
    )


def top_products_by_country(
    spark: SparkSession, source: ModelSource, k: int = 5
) -> DataFrame:
    """Return the top `k` products by units sold for each country and quarter."""
    model = open_model(spark, source)
    group_cols = ["pais", "anio", "trimestre"]
    product_sales = (
        model.sales().groupBy(*group_cols, "product_key").agg(*_sales_aggregates())
    )
    top_products = top_k_per_group(
        product_sales, group_cols, k, F.desc("unidades"), "product_key"
    )
    # Names can be long, so join them after the top-k filter to avoid shuffling them with every sales row.
    product_names = model.current(PRODUCTS).selectExpr(
        "product_id AS product_key", "nombre_producto"
    )
    return lookup_join(top_products, product_names, "product_key").select(
        *group_cols, "position", "product_key", "nombre_producto", "unidades", "ventas"
    )


def product_abc(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Rank all sold products by sales and assign ABC classes: A up to 80% of the total, B up to 95%, C for the rest."""
    product_sales = (
        open_model(spark, source)
        .sales()
        .groupBy("product_key")
        .agg(total("monto_total").alias("ventas"))
    )
    ranked = with_running_totals(
        product_sales,
        [],
        [F.desc("ventas"), "product_key"],
        {"position": F.lit(1), "so_far": F.col("ventas")},
    )
    # Leave headroom in the decimal precision so that multiplying by up to 100 stays exact.
    preceding_total, grand_total = (
        amount.cast("decimal(34,2)")
        for amount in (F.expr("so_far - ventas"), F.col("so_far_total"))
    )
    classes = [
        F.when(preceding_total * 100 < grand_total * percent, name)
        for name, percent in ABC_THRESHOLDS.items()
    ]
    return ranked.select(
        "product_key",
        "position",
        "ventas",
        safe_divide("so_far", "so_far_total").alias("cumulative_share"),
        F.coalesce(*classes, F.lit("C")).alias("abc"),
    )


def stock_cover(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Compute days of stock cover for every product, based on its sales rate over the last 90 days."""
    model = open_model(spark, source)
    daily_units = materialize(
        model.sales()
        .groupBy("product_key", "fecha")
        .agg(F.sum("cantidad").alias("units"))
    )
    recent_units = F.when(F.col("age") < RECENT_DAYS, F.col("units"))
    product_sales = (
        with_age_days(daily_units, "fecha")
        .groupBy("product_key")
        .agg(F.sum(recent_units).alias("units"), F.max("fecha").alias("last_sold"))
    )
    on_hand = (
        F.when(F.col("stock_actual") < 0, 0)
        .otherwise(F.col("stock_actual"))
        .cast("bigint")
    )
    return (
        model.current(PRODUCTS)
        .withColumnRenamed("product_id", "product_key")
        .join(product_sales, "product_key", "left")
        .select(
            "product_key",
            "proveedor",
            "stock_actual",
            F.coalesce("units", F.lit(0)).alias("units_90d"),
            "last_sold",
            safe_divide(on_hand * RECENT_DAYS, "units").alias("cover_days"),
        )
    )


def discount_cost(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Compute gross sales, net sales and discount amount per category and discount rate."""
    return (
        open_model(spark, source)
        .sales()
        .groupBy("categoria", "descuento")
        .agg(
            F.count("*").alias("sale_count"),
            F.sum("cantidad").alias("unidades"),
            total(gross_amount()).alias("bruto"),
            total("monto_total").alias("ventas"),
        )
        .withColumns(
            {
                "descontado": (F.col("bruto") - F.col("ventas")).cast(
                    TOTAL_AMOUNT_TYPE
                ),
                "out_of_range": ~F.col("descuento").between(0, 1),
            }
        )
    )


def discount_elasticity(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Fit a least-squares regression of log(quantity) on log(1 - discount) for each category.

    The slope is the price elasticity. It is null for categories with only one distinct discount rate.
    """
    log_quantity = F.log("cantidad")
    log_price = F.log(1 - F.col("descuento"))
    has_multiple_discounts = F.min("descuento") < F.max("descuento")
    return (
        open_model(spark, source)
        .sales()
        .filter("descuento >= 0 AND descuento < 1")
        .groupBy("categoria")
        .agg(
            F.count("*").alias("sale_count"),
            F.when(has_multiple_discounts, F.regr_slope(log_quantity, log_price)).alias(
                "elasticity"
            ),
            F.when(
                has_multiple_discounts, F.regr_intercept(log_quantity, log_price)
            ).alias("intercept"),
        )
    )
