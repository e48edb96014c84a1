"""Tests for the fixed overhead of each restarted update and each landed file, independent of row count."""

from __future__ import annotations

from mostrador import Warehouse
from mostrador.entities import CUSTOMERS, ORDERS
from mostrador.session import ARTIFACT_ISOLATION, configure
from mostrador.streaming.bronze import BronzeTable
from mostrador.streaming.silver import SilverTable
from tests.compare import collect_sorted_rows, settings
from tests.shop import customer, land_records, order


def count_update_compilations(spark) -> int:
    compilation_metric = (
        spark._jvm.org.apache.spark.metrics.source.CodegenMetrics.METRIC_COMPILATION_TIME()
    )
    warehouse = Warehouse.scratch(spark)
    land_records(warehouse, "first", order(1))
    BronzeTable(warehouse, ORDERS).update()
    count_before = compilation_metric.getCount()
    SilverTable(warehouse, ORDERS).follow_bronze()
    return compilation_metric.getCount() - count_before


def test_restarted_update_reuses_codegen_cache(spark):
    count_update_compilations(spark)
    warm_cache_compilations = count_update_compilations(spark)
    with settings(spark, {ARTIFACT_ISOLATION: "true"}):
        assert configure(spark).conf.get(ARTIFACT_ISOLATION) == "true"
        assert warm_cache_compilations < count_update_compilations(spark)


def test_csv_record_longer_than_parser_buffer_is_read_intact(warehouse):
    long_name = 'Ana, "Ñ" ' * 20_000
    land_records(
        warehouse,
        "first",
        customer(1, nombre=long_name),
        customer(2, nombre="a " * 50_000),
    )
    bronze = BronzeTable(warehouse, CUSTOMERS)
    bronze.update()
    bronze_df = bronze.table.read().select("customer_id", "nombre", "segmento")
    assert collect_sorted_rows(bronze_df) == [
        ("1", long_name, "Retail"),
        ("2", "a " * 50_000, "Retail"),
    ]
