"""The star schema: three dimensions and a fact table at order-line grain.

All clean versions of a record are included, so an id with several versions fans out into multiple
fact rows. Use `mostrador.plans.sales` for exactly one row per order line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.entities import AUDIT_TIME
from mostrador.functions.dates import date_key, date_names, date_parts, is_weekend
from mostrador.functions.money import net_amount
from mostrador.functions.predicates import is_non_negative, positive, present
from mostrador.operators.dimensions import (
    build_dimension,
    get_date_bounds,
    explode_date_range,
)
from mostrador.operators.joins import lookup_join
from mostrador.operators.quality import Rule, Severity

FACT_RULES = (
    Rule("fk_customer_key_presente", present("customer_key"), Severity.DROP),
    Rule("fk_product_key_presente", present("product_key"), Severity.DROP),
    Rule("fk_date_key_presente", present("date_key"), Severity.DROP),
    Rule("cantidad_positiva", positive("cantidad"), Severity.DROP),
    Rule("monto_total_no_negativo", is_non_negative("monto_total"), Severity.DROP),
    Rule(
        "precio_unitario_no_negativo", is_non_negative("precio_unitario"), Severity.WARN
    ),
)


def _attribute_columns(df: DataFrame, key: str) -> list[str]:
    return [name for name in df.columns if name not in (key, AUDIT_TIME)]


def build_customer_dimension(customers: DataFrame) -> DataFrame:
    """Build the customer dimension with one row per input row, dropping the audit timestamp."""
    return build_dimension(
        customers,
        "customer_id",
        "customer_key",
        _attribute_columns(customers, "customer_id"),
    )


def build_product_dimension(products: DataFrame) -> DataFrame:
    """Build the product dimension with one row per input row, unit price as list price, and no audit timestamp."""
    products = products.withColumnRenamed("precio_unitario", "precio_lista")
    return build_dimension(
        products,
        "product_id",
        "product_key",
        _attribute_columns(products, "product_id"),
    )


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Build the date dimension from the first order date to the last, including dates with no orders."""
    return explode_date_range(get_date_bounds(orders, "fecha_pedido")).withColumns(
        {
            "date_key": date_key("fecha"),
            **date_parts("fecha"),
            **date_names("fecha"),
            "es_fin_de_semana": is_weekend("fecha"),
        }
    )


def build_order_headers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the order-level columns of the fact table; `customer_key` is null if the dimension has no match.

    Customers are joined to orders rather than to lines, which avoids an extra shuffle of the lines.
    """
    headers = orders.select(
        "order_id",
        "customer_id",
        "canal_venta",
        "estado_pedido",
        date_key("fecha_pedido").alias("date_key"),
        F.lit(True).alias("has_order"),
    )
    return lookup_join(
        headers, customers.select("customer_id", "customer_key"), "customer_id", "left"
    )


def fact_candidates(
    lines: DataFrame, headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Join lines to their products and order headers and add the net amount, before `FACT_RULES` are applied.

    Left joins keep orphaned lines, so they are counted as rule violations instead of being silently dropped.
    """
    lines = lookup_join(
        lines, products.select("product_id", "product_key"), "product_id", "left"
    )
    return lookup_join(lines, headers, "order_id", "left").withColumn(
        "monto_total", net_amount()
    )
