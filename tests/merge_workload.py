"""Workload that merges the same small batch into histories of different sizes, with the Spark event log enabled.

Takes a directory and the history sizes as arguments. Each measured merge uses its history size as the Spark job
group, and that size is printed alongside the row metrics reported by the library.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from mostrador.entities import CUSTOMERS, LINES, ORDERS, PRODUCTS, Entity

# Shrink Parquet pages so that data skipping works on these small tables as it does on large ones.
SMALL_PAGES = {"spark.hadoop.parquet.page.row.count.limit": "200"}
FIELDS = {
    CUSTOMERS: {"segmento": "'Retail'"},
    PRODUCTS: {"precio_unitario": "1"},
    ORDERS: {
        "customer_id": "id",
        "fecha_pedido": "'2024-01-01'",
        "estado_pedido": "'completado'",
    },
    LINES: {
        "order_id": "id",
        "product_id": "id",
        "cantidad": "1",
        "precio_unitario": "1",
        "descuento": "0",
    },
}


def records(
    spark: SparkSession,
    entity: Entity,
    start_id: int,
    count: int,
    audit_minute_expr: str = "id",
) -> DataFrame:
    """Generate synthetic raw rows with consecutive IDs and, by default, audit timestamps one minute apart."""
    columns = dict.fromkeys(entity.fields, "NULL") | {entity.key: "id"} | FIELDS[entity]
    columns["audit_timestamp"] = (
        f"timestamp_seconds(1700000000 + 60 * ({audit_minute_expr}))"
    )
    return spark.range(start_id, start_id + count).selectExpr(
        *(f"string({value}) AS {name}" for name, value in columns.items())
    )
