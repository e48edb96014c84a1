"""Tests for the cleanup and retention of materialized intermediate results."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import DataFrame

from mostrador.operators import graphs
from mostrador.operators.scratch import materialize, release, stored_steps
from mostrador.sources.storage import Location

# Mock the session, since an installation's defaults may set a checkpoint directory on every real one.
SCRATCH_WRITE_SCRIPT = """
import os, sys
from unittest.mock import Mock
from mostrador.session import scratch_path

context = Mock(master="local", applicationId="application", getCheckpointDir=Mock(return_value=None))
context.setCheckpointDir = lambda folder: context.getCheckpointDir.configure_mock(return_value=folder)
path = scratch_path(Mock(sparkContext=context, conf={"spark.checkpoint.dir": sys.argv[1]}), "table")
os.makedirs(path)
print(path)
"""


def get_table_location(df: DataFrame) -> Location:
    return Location(df.sparkSession, df.inputFiles()[0].rpartition("/")[0])


def test_release_ignores_source_and_derived_dataframes(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    first_df = materialize(source_df)
    second_df = materialize(source_df)
    release(source_df, first_df, first_df, second_df.select("id"))
    assert (
        not get_table_location(first_df).exists()
        and source_df.count() == second_df.count() == 3
    )


def test_stored_steps_tracks_materialized_dataframes_for_bulk_release(spark):
    source_df = materialize(spark.range(2))
    with stored_steps() as outer_steps:
        with stored_steps() as inner_steps:
            inner_df = materialize(source_df)
        outer_df = materialize(inner_df)
    result_df = materialize(outer_df)
    release(*outer_steps)
    assert (inner_steps, outer_steps) == ([inner_df], [inner_df, outer_df]) and not any(
        get_table_location(df).exists() for df in outer_steps
    )
    assert source_df.count() == result_df.count() == 2


@pytest.fixture
def steps(monkeypatch) -> list[DataFrame]:
    """Record every DataFrame that the graph algorithms materialize during a test."""
    materialized_dfs = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    return materialized_dfs


def test_connected_components_releases_all_but_last_step(spark, steps):
    components_df = graphs.connected_components(
        spark.range(16).selectExpr("id AS src", "id + 1 AS dst")
    )
    assert sorted(map(tuple, components_df.collect())) == [
        (node, 0) for node in range(17)
    ]
    assert len(steps) > 2 and [get_table_location(step).exists() for step in steps] == [
        False
    ] * (len(steps) - 1) + [True]


def test_louvain_releases_all_but_edges_and_community_assignments(spark, steps):
    triangle_edges = [(1, 2), (2, 3), (1, 3), (3, 4), (4, 5), (5, 6), (4, 6)]
    edges_df = spark.createDataFrame(
        [(*edge, 1) for edge in triangle_edges], "src long, dst long, weight long"
    )
    community = dict(
        graphs.louvain_communities(edges_df).select("node", "community").collect()
    )
    assert (
        community[1]
        == community[2]
        == community[3]
        != community[4]
        == community[5]
        == community[6]
    )
    retained_columns = [
        sorted(step.columns) for step in steps if get_table_location(step).exists()
    ]
    assert retained_columns == [["dst", "src", "weight"], ["community", "node"]]


@pytest.mark.parametrize("is_given", [False, True])
def test_scratch_dir_is_deleted_on_exit_unless_explicitly_configured(
    tmp_path, pytestconfig, is_given
):
    command = [
        sys.executable,
        "-c",
        SCRATCH_WRITE_SCRIPT,
        str(tmp_path / "given") if is_given else "",
    ]
    env = {**os.environ, "TMPDIR": str(tmp_path)}
    result = subprocess.run(
        command, cwd=pytestconfig.rootpath, env=env, capture_output=True, text=True
    )
    assert result.stdout.startswith(str(tmp_path)), result.stderr
    assert os.path.exists(result.stdout.strip()) == is_given
