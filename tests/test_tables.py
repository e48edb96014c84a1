"""Tests for committing, replacing and merging warehouse tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from mostrador import Warehouse
from mostrador.operators.frames import create_local_df
from mostrador.operators.pruning import KeySet
from mostrador.session import scratch_path
from mostrador.sources.tables import (
    AppendTable,
    MergeTable,
    SnapshotTable,
    TableSpec,
    list_superseded_versions,
)
from tests.compare import collect_sorted_rows
from tests.shop import local_path

SPEC = TableSpec(
    "gold", "numbers", "It's a table of numbers", {"key": "int", "n": "bigint"}
)


def numbers(spark, *rows):
    return create_local_df(spark, rows, "key int, n bigint")


def make_failing_df(spark):
    return spark.range(8, numPartitions=8).selectExpr(
        "1 AS key", "if(id < 7, id, raise_error('made to fail')) AS n"
    )


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    table = AppendTable(warehouse, SPEC)
    assert (
        collect_sorted_rows(spark.table(table.name))
        == collect_sorted_rows(table.read())
        == []
    )
    for batch_id, rows in [
        (0, [(1, 1)]),
        (1, [(2, 2), (2, 2)]),
        (1, [(3, 3)]),
        (2, []),
    ]:
        table.append(numbers(spark, *rows), batch_id)
    assert (
        collect_sorted_rows(spark.table(table.name))
        == collect_sorted_rows(table.read())
        == [(1, 1), (2, 2), (2, 2)]
    )
    assert collect_sorted_rows(table.read(through=0)) == [(1, 1)]
    assert spark.catalog.getTable(table.name).description == SPEC.comment


def test_failed_append_commits_nothing(spark, warehouse):
    table = AppendTable(warehouse, SPEC)
    with pytest.raises(SparkRuntimeException, match="made to fail"):
        table.append(make_failing_df(spark), 0)
    assert table.numbers() == []
    assert spark.table(table.name).count() == 0


def test_snapshot_replace_is_atomic_and_isolates_existing_readers(spark, warehouse):
    table = SnapshotTable(warehouse, SPEC)
    table.replace(numbers(spark, (1, 1)))
    old_snapshot_df = spark.table(table.name)
    with pytest.raises(SparkRuntimeException, match="made to fail"):
        table.replace(make_failing_df(spark))
    assert collect_sorted_rows(spark.table(table.name)) == [(1, 1)]
    table.replace(numbers(spark, (2, 2)))
    assert (
        collect_sorted_rows(spark.table(table.name)),
        collect_sorted_rows(old_snapshot_df),
    ) == ([(2, 2)], [(1, 1)])
    assert spark.catalog.getTable(table.name).description == SPEC.comment


def test_partitioned_snapshot_can_be_empty_and_superseded_versions_are_listed(
    spark, warehouse
):
    table = SnapshotTable(
        warehouse,
        TableSpec("gold", "parts", "By key", SPEC.columns, partition_by=("key",)),
    )
    for rows in [[(1, 10), (2, 20)], [], [(3, 30)]]:
        table.replace(numbers(spark, *rows))
        assert (
            collect_sorted_rows(spark.table(table.name))
            == collect_sorted_rows(table.read())
            == rows
        )
    (oldest_version,) = list_superseded_versions(warehouse)
    assert sorted(
        folder.name for folder in local_path(oldest_version).glob("key=*")
    ) == ["key=1", "key=2"]


def test_merge_writes_only_changed_rows(spark, warehouse):
    table = MergeTable(warehouse, SPEC)
    table.merge(numbers(spark), numbers(spark, (1, 1), (2, None), (3, 3), (4, 4)), 0)
    existing_df = table.read(
        matching=KeySet(create_local_df(spark, zip([1, 2, 3, 3, 5]), "key int"))
    )
    table.merge(existing_df, numbers(spark, (1, 10), (2, None), (5, 5)), 1)
    assert collect_sorted_rows(table.changes.read_batch(1)) == [
        (1, 1, -1),
        (1, 10, 1),
        (3, 3, -1),
        (5, 5, 1),
    ]
    assert (
        collect_sorted_rows(spark.table(table.name))
        == collect_sorted_rows(table.read())
        == [(1, 10), (2, None), (4, 4), (5, 5)]
    )


def test_compacted_table_reads_only_base_and_later_changes(spark, warehouse):
    table = MergeTable(warehouse, SPEC)
    table.compact()
    states = [
        [(1, 1), (2, None), (3, 3)],
        [(1, 10), (2, None)],
        [(1, 10), (4, 4)],
        [(1, 1), (2, None), (4, 4)],
    ]
    for batch_id, rows in enumerate(states):
        table.merge(table.read(), numbers(spark, *rows), batch_id)
        if batch_id == 1:
            table.compact()
        assert (
            collect_sorted_rows(spark.table(table.name))
            == collect_sorted_rows(table.read())
            == rows
        )
    assert collect_sorted_rows(
        table.read(KeySet(create_local_df(spark, zip([2, 3]), "key int")))
    ) == [(2, None)]
    assert not [
        path
        for path in table.read().inputFiles()
        if "batch-0" in path or "batch-1" in path
    ]


def test_two_warehouses_cannot_share_a_namespace(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "one"), prefix="contested_").set_up()
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, str(tmp_path / "two"), prefix="contested_").set_up()


def mock_cluster_session(conf):
    """A stand-in for a session on a cluster; its addresses are made up for the test."""
    context = SimpleNamespace(
        master="spark://cluster.example",
        applicationId="app-1",
        getCheckpointDir=lambda: None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_is_unique_and_under_cluster_checkpoint_dir():
    session = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs://cluster.example/shared/"}
    )
    first_path = scratch_path(session, "table")
    second_path = scratch_path(session, "table")
    assert first_path != second_path and first_path.startswith(
        "hdfs://cluster.example/shared/app-1/table-"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(mock_cluster_session({}), "table")
