"""Tests that merges and compactions avoid unnecessary shuffles."""

from __future__ import annotations

import pytest
from mostrador.operators.pruning import KeySet
from mostrador.operators.scratch import materialize
from mostrador.sources.tables import MergeTable, SnapshotTable, TableSpec
from tests.compare import get_executed_plan, collect_sorted_rows, settings


@pytest.fixture
def table(warehouse) -> MergeTable:
    return MergeTable(
        warehouse,
        TableSpec(
            "gold", "numbers", "Some numbers", {"id": "bigint", "value": "bigint"}
        ),
    )


def numbers(spark, start: int, end: int, value: int):
    return spark.range(start, end).selectExpr("id", f"{value} + id % 1 AS value")


def test_initial_merge_writes_without_shuffle(spark, table, monkeypatch):
    plans, original_apply = [], table.apply
    monkeypatch.setattr(
        table,
        "apply",
        lambda df, batch_id: plans.append(get_executed_plan(df))
        or original_apply(df, batch_id),
    )
    table.merge(table.read(), numbers(spark, 0, 3, 7), 0)
    table.merge(table.read(), numbers(spark, 1, 4, 7), 1)
    assert "Exchange" not in plans[0]
    assert collect_sorted_rows(table.changes.read_batch(1)) == [(0, 7, -1), (3, 7, 1)]


def test_compaction_aggregates_changes_and_sorts_in_one_shuffle(
    spark, table, monkeypatch
):
    plans, original_write = [], SnapshotTable.write

    def spy_write(base_table, df, directory):
        plans.append(get_executed_plan(df))
        original_write(base_table, df, directory)

    monkeypatch.setattr(SnapshotTable, "write", spy_write)
    for batch_id in range(4):
        batch_df = numbers(spark, batch_id, batch_id + 5, batch_id // 3)
        table.merge(table.read(), batch_df, batch_id)
        if batch_id % 2:
            table.compact()
            assert collect_sorted_rows(table.read()) == collect_sorted_rows(batch_df)
    assert [plan.count("Exchange") for plan in plans] == [1, 1]


def test_large_key_set_is_pruned_to_stored_keys_and_broadcast(spark, table):
    table.merge(table.read(), numbers(spark, 0, 100_000, 7), 0)
    incoming_keys = KeySet(
        materialize(spark.range(99_998, 200_000).union(spark.range(1)))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        matched_df = table.read(matching=incoming_keys.narrowed_to(table.stored_keys()))
        plan = get_executed_plan(matched_df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert collect_sorted_rows(matched_df) == [(0, 7), (99_998, 7), (99_999, 7)]
