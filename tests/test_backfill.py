"""Tests for backfilling a loaded warehouse after its data quality rules change."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from mostrador import OnViolation, Warehouse, refresh
from mostrador.entities import ORDERS
from mostrador.jobs.backfill import CHANNEL_RULES, backfill
from mostrador.operators.quality import Rule, RuleViolationError, Severity
from mostrador.sources.tables import AppendTable
from mostrador.sources.update_log import UpdateLog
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

# Orders 1 and 3 pass the default rules; orders 1 and 2 pass the new rules.
HISTORY = (order(1), order(2, estado_pedido=None), order(3, canal_venta=None))


@pytest.fixture
def loaded(warehouse) -> Warehouse:
    land_records(
        warehouse,
        "first",
        customer(1),
        product(1),
        *HISTORY,
        *(line(key, key) for key in range(1, 6)),
    )
    refresh(warehouse)
    return warehouse


def read_order_ids(warehouse: Warehouse, layer: str, table_name: str) -> list[int]:
    return sorted(
        row.order_id
        for row in warehouse.spark.table(
            f"{warehouse.namespace(layer)}.{table_name}"
        ).collect()
    )


def get_file_mtimes(warehouse: Warehouse, *folders: str) -> dict:
    paths = (
        path
        for folder in folders
        for path in (local_path(warehouse.root) / folder).rglob("*")
    )
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


def rule_counts(warehouse: Warehouse) -> dict:
    counts_df = (
        UpdateLog(warehouse)
        .rule_counts("silver")
        .filter("dataset = 'pedidos' AND failed > 0")
    )
    return {rule: tuple(result) for _, rule, *result in collect_sorted_rows(counts_df)}


def test_failing_rules_leave_files_unchanged_and_refresh_resumes_interrupted_backfill(
    loaded, monkeypatch
):
    strict_rules = [Rule("has_channel", "canal_venta IS NOT NULL", Severity.FAIL)]
    mtimes_before = get_file_mtimes(loaded, ".")
    for rules, expected_error in [
        (strict_rules, RuleViolationError),
        ([Rule("typo", "chanel > 0")], AnalysisException),
    ]:
        with pytest.raises(expected_error):
            backfill(loaded, ORDERS, rules)
    assert get_file_mtimes(loaded, ".") == mtimes_before

    original_commit_pack = AppendTable.commit_pack

    def fail_on_silver_commit(table, *args):
        if table.spec.layer == "silver":
            raise ConnectionError("made up for the test")
        original_commit_pack(table, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(AppendTable, "commit_pack", fail_on_silver_commit)
        backfill(loaded, ORDERS, strict_rules, OnViolation.SET_ASIDE)
    assert read_order_ids(loaded, "silver", "pedidos") == [1, 3]
    land_records(loaded, "second", *HISTORY, order(4))
    refresh(loaded, OnViolation.SET_ASIDE)
    assert read_order_ids(loaded, "gold", "fact_ventas") == [1, 2, 4]
    assert [
        read_order_ids(loaded, "quality", f"pedidos_{outcome}")
        for outcome in ("dropped", "set_aside")
    ] == [[], [3]]
    assert rule_counts(loaded) == {"has_channel": ("fail", 3, 1)}


def test_rules_can_change_on_empty_table_but_backfill_rejects_rows_missing_from_bronze(
    spark, warehouse
):
    SilverTable(warehouse, ORDERS).change_rules(CHANNEL_RULES)
    SilverTable(warehouse, ORDERS).append(
        spark.createDataFrame(build_raw_table(ORDERS, HISTORY)), 0
    )
    assert read_order_ids(warehouse, "silver", "pedidos") == [1, 2]
    with pytest.raises(ValueError, match="not fed from bronze"):
        backfill(warehouse, ORDERS, ORDERS.rules)
