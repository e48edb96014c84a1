"""Order-level reports."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.entities import CANCELLED, IN_PROGRESS, ORDERS
from mostrador.functions.money import TOTAL_AMOUNT_TYPE, safe_divide, total
from mostrador.operators.joins import lookup_join
from mostrador.operators.ranking import exact_percentiles, with_running_totals
from mostrador.operators.scratch import materialize
from mostrador.plans.model import ModelSource, open_model
from mostrador.plans.sales import aggregate_order_totals
from mostrador.plans.tables import FACT_COLUMNS
from mostrador.sources.tables import TableSpec, store
from mostrador.sources.warehouse import Warehouse

CUBE_DIMENSIONS = {
    "anio": "int",
    "canal_venta": "string",
    "segmento": "string",
    "estado_pedido": "string",
}
SALES_CUBE = TableSpec(
    "gold",
    "cubo_ventas",
    "Sales, orders and customers for every combination of year, channel, segment and status",
    {
        "rolled_up": "int",
        **CUBE_DIMENSIONS,
        "ventas": TOTAL_AMOUNT_TYPE,
        "pedidos": "bigint",
        "clientes": "bigint",
        "ticket_promedio": "double",
    },
)
ORDER_SAMPLE = TableSpec(
    "gold",
    "muestra_pedidos",
    "All sales of a sample of the orders, with the number of orders that each stands for",
    {**FACT_COLUMNS, "weight": "double"},
)


def cancellation_rate(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Compute the cancellation rate and cancelled value per month and channel. The rate excludes in-progress orders."""
    is_cancelled, is_in_progress = (
        F.col("estado_pedido") == status for status in (CANCELLED, IN_PROGRESS)
    )
    return (
        open_model(spark, source)
        .current(ORDERS)
        .filter("fecha_pedido IS NOT NULL")
        .groupBy(
            F.year("fecha_pedido").alias("anio"),
            F.month("fecha_pedido").alias("mes"),
            "canal_venta",
        )
        .agg(
            F.count("*").alias("pedidos"),
            F.count_if(is_cancelled).alias("cancelados"),
            F.count_if(is_in_progress).alias("en_proceso"),
            safe_divide(F.count_if(is_cancelled), F.count_if(~is_in_progress)).alias(
                "cancel_rate"
            ),
            total(F.when(is_cancelled, F.col("total_pedido"))).alias("total_cancelado"),
        )
    )


def ticket_percentiles(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Compute exact percentiles of order value per channel and segment, without interpolation."""
    group_cols = ["canal_venta", "segmento"]
    order_totals = aggregate_order_totals(
        open_model(spark, source).sales(), *group_cols
    )
    percentiles = exact_percentiles(
        order_totals, group_cols, "ventas", [25, 50, 90, 99, 100]
    )
    return percentiles.withColumnsRenamed({"n": "pedidos", "p100": "max_ticket"})


def sales_cube(
    spark: SparkSession, source: ModelSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store dashboard totals for all sixteen grouping sets of year, channel, segment and status.

    `rolled_up` is the grouping id: one bit per rolled-up column, with year as the most significant. Each order
    belongs to exactly one cell, so order counts are additive and only customers need a distinct count. Customers are
    encoded as bitmaps over blocks of 64 keys, so a cell is expanded sixteen times per block rather than per customer.
    """
    orders = aggregate_order_totals(
        open_model(spark, source).sales(), *CUBE_DIMENSIONS, "customer_key"
    ).withColumns(
        {
            "block": F.shiftright("customer_key", 6),
            "buyers": F.expr("shiftleft(1L, int(customer_key & 63))"),
            "pedidos": F.lit(1),
        }
    )
    sums = (total("ventas").alias("ventas"), F.sum("pedidos").alias("pedidos"))
    buyer_bitmap = F.bit_or("buyers").alias("buyers")
    cells = orders.groupBy("block", *CUBE_DIMENSIONS).agg(*sums, buyer_bitmap)
    subset_sizes = range(len(CUBE_DIMENSIONS) + 1)
    grouping_sets = [
        ["block", *subset]
        for size in subset_sizes
        for subset in combinations(CUBE_DIMENSIONS, size)
    ]
    grouped_cells = cells.groupingSets(grouping_sets, "block", *CUBE_DIMENSIONS)
    cube = (
        grouped_cells.agg(F.grouping_id().alias("rolled_up"), *sums, buyer_bitmap)
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(*sums, F.sum(F.bit_count("buyers")).alias("clientes"))
    )
    return store(
        cube.withColumn("ticket_promedio", safe_divide("ventas", "pedidos")),
        SALES_CUBE,
        warehouse,
    )


def order_sample(
    spark: SparkSession,
    source: ModelSource,
    warehouse: Warehouse | None = None,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Store all sales rows for a sample of orders, stratified by channel, and return the sampled order totals.

    Takes 1 / `one_in` of each channel's orders, rounded up, ranked by id hash so the sample is uniform and repeatable.
    """
    sales = materialize(open_model(spark, source).sales().select(*FACT_COLUMNS))
    orders = (
        sales.select("order_id", "canal_venta")
        .distinct()
        .withColumn("lot", F.xxhash64(F.lit(seed), "order_id"))
    )
    sample_size = F.expr(f"(place_total + {one_in - 1}) div {one_in}")
    sampled_orders = (
        with_running_totals(
            orders, ["canal_venta"], ["lot", "order_id"], {"place": F.lit(1)}
        )
        .filter(F.col("place") <= sample_size)
        .select("order_id", safe_divide("place_total", sample_size).alias("weight"))
    )
    sampled_sales = store(
        lookup_join(sales, sampled_orders, "order_id"), ORDER_SAMPLE, warehouse
    )
    totals = aggregate_order_totals(sampled_sales, "canal_venta", "weight")
    return totals.select("order_id", "canal_venta", "sale_count", "ventas", "weight")
