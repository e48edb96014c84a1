"""Recipes for ingesting files and writing tables. Each recipe runs in a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.entities import CUSTOMERS, ORDERS, PRODUCTS, Entity
from mostrador.jobs.upkeep import pack_small_files
from mostrador.operators.frames import create_local_df
from mostrador.plans.model import Model
from mostrador.plans.tables import bronze_spec
from mostrador.sources.archive import extract_archive_id, land_files, read_archive
from mostrador.sources.landing import read_landing_files
from mostrador.sources.raw import DELIVERY_COLUMN, RawTables, list_delivery_numbers
from mostrador.sources.tables import AppendTable, SnapshotTable, TableSpec
from mostrador.sources.warehouse import Warehouse
from mostrador.streaming.bronze import BronzeTable
from mostrador.streaming.replay import replay_deliveries
from mostrador.streaming.subscriptions import subscribe_to_bronze
from mostrador.streaming.updates import run_update


def _sink_table_spec(name: str, columns: dict[str, str]) -> TableSpec:
    return TableSpec("live", name, "The rows of a stream, each once", columns)


def _write_stream_to_table(
    stream: DataFrame, warehouse: Warehouse, table_name: str
) -> DataFrame:
    """Append a stream's new rows to a table, then read the table from the catalog."""
    table = AppendTable(warehouse, _sink_table_spec(table_name, dict(stream.dtypes)))
    run_update(stream, table, table.append)
    return warehouse.spark.table(table.name)


def _ingest_file_records(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    land_files(read_archive(spark, data_dir), warehouse, [entity])
    records = read_landing_files(spark, str(warehouse.landing_folder(entity)), entity)
    return _write_stream_to_table(
        records.select(*entity.fields), warehouse, entity.name
    )


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customer CSV files into a table, reading every field as a string."""
    return _ingest_file_records(spark, data_dir, CUSTOMERS)


def ingest_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order files, each a JSON array, into a table, reading every field as a string."""
    return _ingest_file_records(spark, data_dir, ORDERS)


def ingest_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the product files, then count each source file's records and how many have an ingestion timestamp."""
    warehouse = Warehouse.scratch(spark)
    land_files(read_archive(spark, data_dir), warehouse, [PRODUCTS])
    bronze = BronzeTable(warehouse, PRODUCTS)
    bronze.update()
    grouped_by_file = bronze.table.read().groupBy(
        extract_archive_id().alias("archivo_id")
    )
    return grouped_by_file.agg(
        F.count("*").alias("records"), F.count("_ingested_at").alias("stamped_records")
    )


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the customer files one delivery at a time, and count the files and records read by each update."""
    warehouse = Warehouse.scratch(spark)
    archive = read_archive(spark, data_dir).filter(F.col("entidad") == CUSTOMERS.name)
    bronze = BronzeTable(warehouse, CUSTOMERS)
    batch_stats = []
    for batch_id, delivery_number in enumerate(list_delivery_numbers(archive)):
        land_files(
            archive.filter(F.col(DELIVERY_COLUMN) == delivery_number),
            warehouse,
            [CUSTOMERS],
        )
        bronze.update()
        file_count, record_count = (
            bronze.table.read_batch(batch_id)
            .agg(F.count_distinct("_source_file"), F.count("*"))
            .first()
        )
        batch_stats.append((delivery_number, file_count, record_count))
    return create_local_df(
        spark, batch_stats, "lote int, files_with_records bigint, records bigint"
    )


def table_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze products table across appends and compaction; each row is emitted exactly once."""
    warehouse = Warehouse.scratch(spark)

    def consume_new_rows() -> DataFrame:
        with subscribe_to_bronze(
            warehouse, PRODUCTS, _sink_table_spec(PRODUCTS.name, PRODUCTS.raw_fields)
        ) as bronze_stream:
            return _write_stream_to_table(
                bronze_stream.select(*PRODUCTS.fields), warehouse, PRODUCTS.name
            )

    for _ in replay_deliveries(RawTables(spark, data_dir), warehouse, PRODUCTS):
        consume_new_rows()
    pack_small_files(AppendTable(warehouse, bronze_spec(PRODUCTS)))
    return consume_new_rows()


def table_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the product deliveries to bronze, then read all committed rows through the catalog."""
    warehouse = Warehouse.scratch(spark)
    table = AppendTable(warehouse, bronze_spec(PRODUCTS))
    for _ in replay_deliveries(RawTables(spark, data_dir), warehouse, PRODUCTS):
        pass
    return spark.table(table.name)


def streaming_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the typed orders into a table that is created on first use, and read it back."""
    orders = ORDERS.typed(RawTables(spark, data_dir).read_stream(ORDERS))
    return _write_stream_to_table(orders, Warehouse.scratch(spark), ORDERS.name)


def materialized_view_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean products, overwrite them with their current versions, then read the table from the catalog."""
    model = Model(RawTables(spark, data_dir).read)
    spec = TableSpec("gold", "catalogo", "The products on offer", PRODUCTS.fields)
    table = SnapshotTable(Warehouse.scratch(spark), spec)
    table.replace(model.clean(PRODUCTS))
    table.replace(model.current(PRODUCTS))
    return spark.table(table.name)
