"""Tests for refreshing a warehouse from real files: restarts, duplicates, late-arriving dimensions and failures."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from mostrador import OnViolation, StoredModel, Warehouse, refresh
from mostrador.audits.files import check_landing_folders, landing_file_check
from mostrador.entities import CUSTOMERS, LINES, ORDERS
from mostrador.jobs.drills import cut_off_update
from mostrador.jobs.gold import refresh_wide_sales
from mostrador.jobs.refresh import rebuild_without_bad_files
from mostrador.operators.quality import RuleViolationError
from mostrador.plans.tables import FACT
from mostrador.reports.dashboard import sales_by_segment
from mostrador.reports.products import product_abc
from mostrador.sources.archive import extract_archive_id, land_files, read_archive
from mostrador.sources.tables import AppendTable
from mostrador.sources.update_log import UpdateLog
from mostrador.sources.warehouse import LAYERS
from mostrador.streaming.bronze import BronzeTable
from mostrador.streaming.silver import SilverTable
from tests.compare import collect_sorted_rows
from tests.shop import (
    customer,
    land_records,
    line,
    local_path,
    order,
    product,
    build_raw_table,
)

PARENT_RECORDS = (customer(1), product(1), order(1))


def named(warehouse, layer, table_name):
    return warehouse.spark.table(f"{warehouse.namespace(layer)}.{table_name}")


def get_fact_order_item_ids(warehouse):
    return [
        item_id
        for (item_id,) in collect_sorted_rows(
            named(warehouse, "gold", "fact_ventas").select("order_item_id")
        )
    ]


def get_rule_failure_counts(warehouse, layer):
    return {
        rule: failed
        for _, rule, _, _, failed in collect_sorted_rows(
            UpdateLog(warehouse).rule_counts(layer)
        )
        if failed
    }


def get_table_file_mtimes(warehouse):
    root = local_path(warehouse.root)
    return {
        path: path.stat().st_mtime_ns
        for layer in LAYERS
        for path in (root / layer).rglob("*")
        if path.is_file()
    }


def simulate_restart(warehouse):
    """Return a warehouse on the same storage with no catalog entries, as a new process would see it."""
    prefix = warehouse.namespace("gold").strip("`").removesuffix("gold")
    return Warehouse(
        warehouse.spark.newSession(), str(warehouse.root), prefix=f"restarted_{prefix}"
    )


def test_refresh_resumes_deduplicates_and_handles_late_arriving_dimensions(warehouse):
    land_records(
        warehouse,
        "first",
        *PARENT_RECORDS,
        line(1),
        line(2, product_id=2),
        line(3, cantidad=0),
    )
    refresh(warehouse)
    assert get_fact_order_item_ids(warehouse) == [1]
    assert get_rule_failure_counts(warehouse, "gold") == {"fk_product_key_presente": 1}

    warehouse = simulate_restart(warehouse)
    land_records(
        warehouse,
        "second",
        product(2),
        line("001", precio_unitario="10"),
        line(3, cantidad=0),
        line(4),
    )
    refresh(warehouse)
    assert get_fact_order_item_ids(warehouse) == [1, 2, 4]
    assert named(warehouse, "bronze", LINES.raw_name).count() == 6
    assert get_rule_failure_counts(warehouse, "gold") == {}
    assert get_rule_failure_counts(warehouse, "silver") == {"cantidad_mayor_a_cero": 1}

    mtimes_before = get_table_file_mtimes(warehouse)
    warehouse = simulate_restart(warehouse)
    refresh(warehouse)
    assert get_table_file_mtimes(warehouse) == mtimes_before
    assert get_fact_order_item_ids(warehouse) == [1, 2, 4]
    namespaces = map(warehouse.namespace, ("bronze", "silver", "gold"))
    tables = [
        table
        for namespace in namespaces
        for table in warehouse.spark.catalog.listTables(namespace)
    ]
    assert (
        len([table for table in tables if table.description and not table.isTemporary])
        == 12
    )


def test_null_foreign_key_fails_every_refresh_until_quarantined(warehouse):
    land_records(warehouse, "good", *PARENT_RECORDS, line(1))
    refresh(warehouse)
    land_records(warehouse, "bad", line(2), line(3, order_id=None, cantidad=0))
    for _ in range(2):
        with pytest.raises(RuleViolationError, match="fks_no_nulas"):
            refresh(warehouse)
        assert named(warehouse, "silver", LINES.name).count() == 1
        assert get_fact_order_item_ids(warehouse) == [1]

    refresh(warehouse, OnViolation.RECOVER)
    assert get_fact_order_item_ids(warehouse) == [1, 2]
    assert collect_sorted_rows(
        named(warehouse, "quality", "detalle_pedidos_set_aside").select(LINES.key)
    ) == [(3,)]
    assert get_rule_failure_counts(warehouse, "silver") == {
        "fks_no_nulas": 1,
        "cantidad_mayor_a_cero": 1,
    }


def test_strict_types_raises_on_invalid_cast_instead_of_returning_null(warehouse):
    land_records(warehouse, "all", *PARENT_RECORDS, line(1), line(2, descuento="10%"))
    with pytest.raises(
        SparkRuntimeException, match="Cannot read descuento as decimal.*10%"
    ):
        refresh(warehouse, OnViolation.RECOVER, strict_types=True)
    assert named(warehouse, "silver", LINES.name).count() == 0
    refresh(warehouse)
    assert collect_sorted_rows(
        named(warehouse, "silver", LINES.name).select(LINES.key, "descuento")
    ) == [(1, 0), (2, None)]


def test_landing_folder_check_matches_archive_check(spark, warehouse, awkward_dir):
    land_files(read_archive(spark, awkward_dir), warehouse)
    audit_columns = ["entidad", "status", "records", "ragged_records"]
    landing_df = check_landing_folders(warehouse).select(
        extract_archive_id("path"), *audit_columns, F.isnull("copy_of")
    )
    archive_df = landing_file_check(spark, awkward_dir).select(
        "archivo_id", *audit_columns, F.isnull("copy_of")
    )
    assert collect_sorted_rows(landing_df) == collect_sorted_rows(archive_df)


def test_dimension_versions_fan_out_star_but_not_sales_and_reports_read_gold_tables(
    spark, warehouse
):
    land_records(
        warehouse,
        "all",
        *PARENT_RECORDS,
        customer(1, audit_timestamp="2024-03-02 10:00:00"),
        line(1),
    )
    refresh(warehouse)
    refresh_wide_sales(warehouse)
    model = StoredModel(warehouse)
    assert get_fact_order_item_ids(warehouse) == [1, 1]
    assert collect_sorted_rows(sales_by_segment(spark, model)) == [
        ("Retail", Decimal("40.00"))
    ]
    assert collect_sorted_rows(product_abc(spark, model)) == [
        (1, 1, Decimal("10.00"), 1.0, "A")
    ]
    assert all(
        "/gold/" in file
        for df in (model.gold(FACT), model.sales())
        for file in df.inputFiles()
    )

    land_records(warehouse, "more", line(2))
    refresh(warehouse)
    assert StoredModel(warehouse).sales().count() == 2


def test_interrupted_update_commits_nothing_and_retry_loses_no_rows(warehouse):
    bronze = BronzeTable(warehouse, CUSTOMERS)
    land_records(warehouse, "first", customer(1), customer(2))
    cut_off_update(bronze)
    assert named(warehouse, "bronze", CUSTOMERS.raw_name).count() == 0
    land_records(warehouse, "second", customer(3))
    for _ in range(2):
        BronzeTable(warehouse, CUSTOMERS).update()
        assert collect_sorted_rows(bronze.table.read().select("customer_id")) == [
            ("1",),
            ("2",),
            ("3",),
        ]


def test_bronze_records_lineage_ingests_old_files_and_ignores_overwritten_files(
    warehouse,
):
    bronze = BronzeTable(warehouse, ORDERS)
    land_records(warehouse, "recent", order(1))
    bronze.update()
    land_records(warehouse, "recent", order(2))
    land_records(warehouse, "restored", order(3))
    os.utime(
        local_path(warehouse.landing_folder(ORDERS)) / "restored.json", (86_400, 86_400)
    )
    bronze.update()
    rows = collect_sorted_rows(
        bronze.table.read().select("order_id", "_source_file", "_ingested_at")
    )
    assert [(key, file.rpartition("/")[2]) for key, file, _ in rows] == [
        ("1", "recent.json"),
        ("3", "restored.json"),
    ]
    assert rows[0][2] < rows[1][2]


def test_crash_between_silver_batch_commits_does_not_double_count(
    spark, warehouse, monkeypatch
):
    raw_df = spark.createDataFrame(
        build_raw_table(LINES, [line(1), line(2, cantidad=0)])
    )
    original_commit = AppendTable.commit

    def fail_silver_commit(table, folder, batch):
        if table.spec.layer == "silver":
            raise ConnectionError("made up for the test")
        original_commit(table, folder, batch)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(AppendTable, "commit", fail_silver_commit)
        SilverTable(warehouse, LINES).append(raw_df, 1)
    silver = SilverTable(warehouse, LINES)
    for batch_id in (1, 1, 2):
        silver.append(raw_df, batch_id)
    assert (silver.table.read().count(), silver.rejected["dropped"].read().count()) == (
        1,
        1,
    )
    assert collect_sorted_rows(UpdateLog(warehouse).row_counts()) == [
        (LINES.name, 2, 1, 1, 0)
    ]


def test_rejects_updates_that_would_cause_data_loss(spark, warehouse, sample_dir):
    raw_df = spark.createDataFrame(build_raw_table(LINES, [line(1)]))
    silver = SilverTable(warehouse, LINES)
    silver.append(raw_df, 2)
    with pytest.raises(ValueError, match="after a higher one"):
        silver.append(raw_df, 1)
    with pytest.raises(ValueError, match="no stream progress"):
        silver.update(BronzeTable(warehouse, LINES).table.read_stream())
    with pytest.raises(ValueError, match="needs an empty warehouse"):
        rebuild_without_bad_files(spark, sample_dir, warehouse)
