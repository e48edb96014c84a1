"""Jobs that update a single bronze or silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mostrador.entities import CUSTOMERS, LINES, ORDERS, PRODUCTS, Entity
from mostrador.sources.archive import extract_archive_id, land_files, read_archive
from mostrador.sources.raw import RawTables
from mostrador.sources.warehouse import Warehouse
from mostrador.streaming.bronze import BronzeTable
from mostrador.streaming.silver import OnViolation, SilverTable


def _ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, entity: Entity
) -> DataFrame:
    """Land an entity's archived files, ingest the new ones, and return all bronze records with their source file ID."""
    warehouse = warehouse or Warehouse.scratch(spark)
    land_files(read_archive(spark, data_dir), warehouse, [entity])
    bronze = BronzeTable(warehouse, entity)
    bronze.update()
    return bronze.table.read().select(
        *entity.fields, extract_archive_id().alias("archivo_id")
    )


def bronze_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the customer CSV files into `bronze.clientes_raw` without casting or validation."""
    return _ingest(spark, data_dir, warehouse, CUSTOMERS)


def bronze_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the product CSV files into `bronze.productos_raw` without casting or validation."""
    return _ingest(spark, data_dir, warehouse, PRODUCTS)


def bronze_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the order JSON files into `bronze.pedidos_raw` without casting or validation."""
    return _ingest(spark, data_dir, warehouse, ORDERS)


def bronze_order_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the order-line JSON files into `bronze.detalle_pedidos_raw` without casting or validation."""
    return _ingest(spark, data_dir, warehouse, LINES)


def _cleanse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, entity: Entity
) -> DataFrame:
    """Stream new rows from an entity's raw table into silver, and return the silver table."""
    silver = SilverTable(warehouse or Warehouse.scratch(spark), entity)
    silver.update(RawTables(spark, data_dir).read_stream(entity), OnViolation.RECOVER)
    return silver.table.read()


def silver_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update `silver.clientes`. An ID and a known segment are required; an invalid email is only a warning."""
    return _cleanse(spark, data_dir, warehouse, CUSTOMERS)


def silver_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update `silver.productos`. An ID and a price are required; invalid stock is only a warning."""
    return _cleanse(spark, data_dir, warehouse, PRODUCTS)


def silver_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update `silver.pedidos`. An ID and a known status are required; an invalid total is only a warning."""
    return _cleanse(spark, data_dir, warehouse, ORDERS)


def silver_order_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update `silver.detalle_pedidos`. An ID and a quantity are required.

    A line with a missing order or product ID fails the update, which is then retried with those lines
    quarantined in `quality.detalle_pedidos_set_aside`.
    """
    return _cleanse(spark, data_dir, warehouse, LINES)
