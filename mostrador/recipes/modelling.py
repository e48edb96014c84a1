"""Recipes for the star schema's keys, joins, date dimension and measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.entities import CUSTOMERS, LINES, ORDERS
from mostrador.functions import dates, money
from mostrador.operators.dimensions import (
    build_dimension,
    get_date_bounds,
    explode_date_range,
)
from mostrador.operators.joins import lookup_join
from mostrador.operators.ranking import top_k
from mostrador.plans import star
from mostrador.plans.model import ModelSource, open_model
from mostrador.plans.tables import DIM_CUSTOMER, DIM_PRODUCT, FACT
from mostrador.reports.dashboard import aggregate_sales


def dimension_projection(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Build a small geography dimension from the clean customers, keyed by a copy of the customer id."""
    return build_dimension(
        open_model(spark, source).clean(CUSTOMERS),
        "customer_id",
        "customer_key",
        ["ciudad", "pais"],
    )


def join_line_order(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Left join each clean order line to every version of its order header."""
    model = open_model(spark, source)
    headers = model.clean(ORDERS).select(
        "order_id", "fecha_pedido", "canal_venta", "estado_pedido"
    )
    return lookup_join(
        model.clean(LINES).select("order_item_id", "order_id"),
        headers,
        "order_id",
        "left",
    )


def join_customer_key(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Look up the customer key for each clean order; it is null if the dimension has no match."""
    model = open_model(spark, source)
    headers = star.build_order_headers(model.clean(ORDERS), model.gold(DIM_CUSTOMER))
    return headers.select("order_id", "customer_id", "customer_key")


def join_product_key(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Look up the product key for each clean order line; it is null if the dimension has no match."""
    model = open_model(spark, source)
    product_keys = model.gold(DIM_PRODUCT).select("product_id", "product_key")
    return lookup_join(
        model.clean(LINES).select("order_item_id", "product_id"),
        product_keys,
        "product_id",
        "left",
    )


def join_star(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Join the fact table to the customer and product dimensions, and aggregate rows and sales by country and category."""
    model = open_model(spark, source)
    joined_df = lookup_join(
        model.gold(FACT),
        model.gold(DIM_CUSTOMER).select("customer_key", "pais"),
        "customer_key",
    )
    joined_df = lookup_join(
        joined_df,
        model.gold(DIM_PRODUCT).select("product_key", "categoria"),
        "product_key",
    )
    return joined_df.groupBy("pais", "categoria").agg(
        F.count("*").alias("fact_rows"), money.total("monto_total").alias("ventas")
    )


def agg_min_max(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return the earliest and latest dates of the clean orders."""
    return get_date_bounds(open_model(spark, source).valid(ORDERS), "fecha_pedido")


def agg_group_sum(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Sum the fact table's sales by order status."""
    return aggregate_sales(open_model(spark, source).gold(FACT), "estado_pedido")


def agg_avg_of_sums(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return the mean total spend per customer and the number of customers in the fact table."""
    customer_spend = aggregate_sales(
        open_model(spark, source).gold(FACT), "customer_key"
    )
    return customer_spend.agg(
        money.safe_divide(F.sum("ventas"), F.count("*")).alias("mean_spend"),
        F.count("*").alias("customers"),
    )


def top_customers(spark: SparkSession, source: ModelSource, k: int = 10) -> DataFrame:
    """Return the top `k` customers by sales in the fact table, breaking ties by lowest customer key."""
    return top_k(
        aggregate_sales(open_model(spark, source).gold(FACT), "customer_key"),
        k,
        F.desc("ventas"),
        "customer_key",
    )


def date_spine(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Generate one row per date from the first clean order to the last."""
    return explode_date_range(agg_min_max(spark, source))


def _distinct_order_dates(spark: SparkSession, source: ModelSource) -> DataFrame:
    return (
        open_model(spark, source)
        .valid(ORDERS)
        .selectExpr("fecha_pedido AS fecha")
        .distinct()
    )


def date_key(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return each distinct clean order date with its date dimension key."""
    return _distinct_order_dates(spark, source).withColumn(
        "date_key", dates.date_key("fecha")
    )


def date_parts(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return each distinct clean order date with its year, quarter, month and day of month."""
    return _distinct_order_dates(spark, source).withColumns(dates.date_parts("fecha"))


def date_names(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return each distinct clean order date with its month and weekday names."""
    return _distinct_order_dates(spark, source).withColumns(dates.date_names("fecha"))


def weekend_flag(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return each distinct clean order date with a weekend flag."""
    return _distinct_order_dates(spark, source).withColumn(
        "es_fin_de_semana", dates.is_weekend("fecha")
    )


def net_amount(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return each clean order line with its amount after discount."""
    lines = (
        open_model(spark, source)
        .clean(LINES)
        .select("order_item_id", "cantidad", "precio_unitario", "descuento")
    )
    return lines.withColumn("monto_total", money.net_amount())
