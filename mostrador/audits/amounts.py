"""Monetary audits: reconcile order totals with order lines, and compare charged prices with list prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.entities import AUDIT_TIME, LINES, ORDERS, PRODUCTS
from mostrador.functions.money import TOTAL_AMOUNT_TYPE, net_amount, total
from mostrador.operators.scratch import materialize
from mostrador.operators.timeline import as_of_join
from mostrador.plans.model import ModelSource, open_model


def order_total_reconciliation(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return current orders whose total does not reconcile with their current lines, with the reason."""
    model = open_model(spark, source)
    line_totals_df = (
        model.current(LINES)
        .withColumn("amount", net_amount())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.count("amount").alias("priced"),
            total("amount").alias("amount"),
        )
    )
    lines_total = F.coalesce("amount", F.lit(0)).cast(TOTAL_AMOUNT_TYPE)
    finding = (
        F.when(F.col("lines").isNull(), "no_lines")
        .when(F.col("total_pedido").isNull(), "no_total")
        .when(F.col("priced") < F.col("lines"), "unpriced_lines")
        .when(F.col("total_pedido") != F.col("amount"), "mismatch")
    )
    # Both sides have one row per order and are already partitioned by the join key.
    return (
        model.current(ORDERS)
        .join(line_totals_df, "order_id", "left")
        .select(
            "order_id",
            finding.alias("finding"),
            "total_pedido",
            F.coalesce("lines", F.lit(0)).alias("line_count"),
            lines_total.alias("lines_total"),
            (F.col("total_pedido") - lines_total)
            .cast(TOTAL_AMOUNT_TYPE)
            .alias("difference"),
        )
        .filter("finding IS NOT NULL")
    )


def list_price_check(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Count each product's sales below or above the list price as of the sale date, and sum the difference."""
    model = open_model(spark, source)
    sales_by_price_df = materialize(
        model.sales()
        .groupBy("product_key", "fecha", F.col("precio_unitario").alias("charged"))
        .agg(F.count("*").alias("sales"), F.sum("cantidad").alias("units"))
    )
    prices_df = model.valid(PRODUCTS).withColumnsRenamed(
        {"product_id": "product_key", "precio_unitario": "listed"}
    )
    price_diff = F.col("charged") - F.col("listed")
    conditions = {
        "unlisted": F.col("listed").isNull(),
        "below_list": price_diff < 0,
        "above_list": price_diff > 0,
    }
    return (
        as_of_join(
            sales_by_price_df, prices_df, "product_key", "fecha", AUDIT_TIME, "listed"
        )
        .groupBy("product_key")
        .agg(
            F.sum("sales").alias("sale_count"),
            *(
                F.sum(F.when(cond, F.col("sales")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ),
            total(F.col("units") * price_diff).alias("price_gap"),
        )
    )
