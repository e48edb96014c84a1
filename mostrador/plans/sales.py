"""Sales: one row per order line, built from the current version of every record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.functions.dates import date_key, date_parts, is_weekend
from mostrador.functions.money import net_amount, total
from mostrador.operators.joins import lookup_join


def join_sales(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame | None,
) -> DataFrame:
    """Denormalize the order lines that have a dated order, a customer, a product and a non-negative amount.

    Each input must have one row per id. The result includes attributes from all four; Spark prunes the
    columns a report does not use. Orders are joined last, so a downstream aggregation by order needs
    no extra shuffle. `products` may be None if every line is known to have a matching product and
    product attributes are not needed.
    """
    customer_attrs = customers.selectExpr(
        "customer_id AS customer_key", "segmento", "pais", "ciudad"
    )
    headers = orders.filter("fecha_pedido IS NOT NULL").selectExpr(
        "order_id",
        "customer_id AS customer_key",
        "fecha_pedido AS fecha",
        "canal_venta",
        "estado_pedido",
    )
    line_amounts = lines.selectExpr(
        "order_item_id",
        "order_id",
        "product_id AS product_key",
        "cantidad",
        "precio_unitario",
        "descuento",
    ).withColumn("monto_total", net_amount())
    sales = line_amounts.filter("monto_total >= 0")
    if products is not None:
        product_attrs = products.selectExpr(
            "product_id AS product_key",
            "nombre_producto",
            "categoria",
            "subcategoria",
            "proveedor",
            "precio_unitario AS precio_lista",
        )
        sales = lookup_join(sales, product_attrs, "product_key")
    sales = lookup_join(
        sales, lookup_join(headers, customer_attrs, "customer_key"), "order_id"
    )
    return sales.withColumns(
        {
            "date_key": date_key("fecha"),
            **date_parts("fecha"),
            "es_fin_de_semana": is_weekend("fecha"),
        }
    )


def purchase_days(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the distinct (`customer_key`, `fecha`) pairs of `join_sales` without computing the full join.

    Rows are deduplicated before each join to limit skew: a very large order is reduced to one row, and a
    walk-in customer account to one row per day.
    """
    order_products = (
        lines.filter(net_amount() >= 0).select("order_id", "product_id").distinct()
    )
    sold_order_ids = (
        lookup_join(order_products, products, "product_id", "left_semi")
        .select("order_id")
        .distinct()
    )
    dated_orders = orders.filter("fecha_pedido IS NOT NULL")
    customer_dates = (
        dated_orders.join(sold_order_ids, "order_id")
        .select("customer_id", "fecha_pedido")
        .distinct()
    )
    return customer_dates.join(customers, "customer_id", "left_semi").toDF(
        "customer_key", "fecha"
    )


def aggregate_order_totals(sales: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate `sale_count` and `ventas` per order, keeping `attributes`, which must be constant within an order."""
    return sales.groupBy("order_id", *attributes).agg(
        F.count("*").alias("sale_count"), total("monto_total").alias("ventas")
    )


def build_basket_items(sales: DataFrame) -> DataFrame:
    """Return the distinct (order, product) pairs as `basket` and `item` columns."""
    return sales.selectExpr("order_id AS basket", "product_key AS item").distinct()
