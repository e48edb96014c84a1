"""The four dashboard metrics, computed from the star schema.

The fact table is pre-aggregated by join key before it is joined to a dimension, so a hot key such as
a popular product or a walk-in account contributes a single row to the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.money import safe_divide, total
from mostrador.operators.ranking import top_k
from mostrador.plans.model import ModelSource, open_model
from mostrador.plans.tables import DIM_CUSTOMER, DIM_PRODUCT, FACT


def aggregate_sales(
    df: DataFrame, *keys: str, amount: str = "monto_total"
) -> DataFrame:
    """Group by `keys` and sum the `amount` column as `ventas`."""
    return df.groupBy(*keys).agg(total(amount).alias("ventas"))


def avg_order_ticket(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return the average order value and order count for orders in the fact table."""
    orders = aggregate_sales(open_model(spark, source).gold(FACT), "order_id")
    return orders.agg(
        safe_divide(F.sum("ventas"), F.count("*")).alias("ticket_promedio"),
        F.count("*").alias("pedidos"),
    )


def sales_by_segment(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return sales per customer segment. A customer with multiple versions is counted once per version."""
    model = open_model(spark, source)
    customer_sales = aggregate_sales(model.gold(FACT), "customer_key")
    return aggregate_sales(
        model.gold(DIM_CUSTOMER).join(customer_sales, "customer_key"),
        "segmento",
        amount="ventas",
    )


def sales_by_channel(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return sales per channel, including undocumented channels."""
    return aggregate_sales(open_model(spark, source).gold(FACT), "canal_venta")


def top_products(
    spark: SparkSession,
    source: ModelSource,
    k: int = 10,
    group_by: Sequence[str] = ("product_key", "nombre_producto"),
) -> DataFrame:
    """Return the top `k` products by units sold. Grouping by name alone would merge distinct products."""
    model = open_model(spark, source)
    units = (
        model.gold(FACT).groupBy("product_key").agg(F.sum("cantidad").alias("units"))
    )
    products = model.gold(DIM_PRODUCT).join(units, "product_key")
    totals = products.groupBy(*group_by).agg(F.sum("units").alias("unidades"))
    return top_k(totals, k, F.desc("unidades"), *map(F.asc_nulls_last, group_by))
