"""Tests for shard balance, contiguous slot numbering and edge cut size."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from mostrador.llm.queries import shard_assignment, text_digest
from mostrador.llm.sharding import assign_shards, partition_graph, write_shards
from mostrador.operators.frames import create_local_df
from tests.compare import settings
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    random_text,
    with_edge_case_rows,
)


def assert_balanced_shards(rows, num_shards: int) -> None:
    counts = Counter(row.shard for row in rows)
    assert set(counts) <= set(range(num_shards))
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


def group_shards_by(rows, column: str) -> dict:
    shards = defaultdict(set)
    for row in rows:
        shards[row[column]].add(row.shard)
    return shards


def test_colocates_duplicates_and_splits_oversized_group(spark):
    texts = [random_text(seed, 9) for seed in range(300)]
    texts += [random_text(seed, 9) for seed in range(60) for _ in range(seed % 3 + 1)]
    rows = with_edge_case_rows(texts + ["flood"] * 210)
    assigned = assign_shards(documents(spark, rows), 8, text_digest()).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in assigned
    ) == to_sorted_tuples(rows)
    assert_balanced_shards(assigned, 8)
    shards_by_text = group_shards_by(assigned, "text")
    assert 3 <= len(shards_by_text.pop("flood")) <= 6
    assert sum(len(shards) > 1 for shards in shards_by_text.values()) <= 3


def test_shard_weights_are_balanced_within_one_row(spark):
    rows = [
        (seed, random_text(seed % 400, 1 + seed % 400 % 37)) for seed in range(500)
    ] + [(None, None)]
    assigned = assign_shards(
        documents(spark, rows), 5, F.col("text"), F.length("text")
    ).collect()
    sizes = [
        sum(len(row.text or "x") for row in assigned if row.shard == shard)
        for shard in range(5)
    ]
    assert all(
        abs(size - sum(sizes) / 5) <= max(len(text or "") for _, text in rows) + 1
        for size in sizes
    )


def test_label_propagation_cuts_few_edges_in_clustered_graph(spark):
    rng = random.Random(0)
    edges = [
        (node, node // 5 * 5 + offset)
        for node in range(200)
        for offset in range(node % 5)
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(10)]
    nodes_df = spark.range(240).select(
        F.col("id").alias("node"),
        F.lit(1).alias("weight"),
        F.xxhash64("id").alias("draw"),
    )
    assigned = partition_graph(
        nodes_df,
        create_local_df(
            spark, [*edges, (1, 1), (2, 999), (None, 3)], "src long, dst long"
        ),
        4,
    ).collect()
    assert_balanced_shards(assigned, 4)
    shard_by_node = {row.node: row.shard for row in assigned}
    # For comparison, a random assignment would cut about 75% of the edges.
    assert len(shard_by_node) == 240 and sum(
        shard_by_node[src] != shard_by_node[dst] for src, dst in edges
    ) < 0.15 * len(edges)


def test_assignment_splits_few_groups_and_is_independent_of_input_partitioning(spark):
    # 2,000 groups of 10 rows, with every row appearing twice. With 41 shards, the shard size is not a multiple of 10.
    docs_df = spark.range(20_000).selectExpr(
        "id DIV 2 AS doc_id", "string(id DIV 10) AS text", "map('a', 1) AS tags"
    )
    assigned, reassigned = (
        assign_shards(df, 41, F.col("text")).collect()
        for df in (docs_df, docs_df.repartition(7))
    )
    assert to_sorted_tuples(assigned) == to_sorted_tuples(reassigned)
    assert_balanced_shards(assigned, 41)
    assert (
        sum(len(shards) > 1 for shards in group_shards_by(assigned, "text").values())
        <= 40
    )
    evenly_assigned = assign_shards(docs_df, 40, F.col("text")).collect()
    assert all(
        len(shards) == 1 for shards in group_shards_by(evenly_assigned, "text").values()
    )


def test_small_graph_cut_matches_brute_force(spark):
    edges = [
        *combinations(range(5), 2),
        *combinations(range(5, 10), 2),
        (0, 5),
        (0, 6),
        (3, 9),
        (9, 10),
    ]
    nodes_df = spark.range(12).select(
        F.col("id").alias("node"),
        F.lit(1).alias("weight"),
        F.xxhash64("id").alias("draw"),
    )
    assigned = partition_graph(
        nodes_df, create_local_df(spark, edges, "src long, dst long"), 2
    ).collect()

    def count_cut_edges(partition: set[int]) -> int:
        return sum((src in partition) != (dst in partition) for src, dst in edges)

    assert_balanced_shards(assigned, 2)
    assert count_cut_edges({row.node for row in assigned if row.shard}) == min(
        map(count_cut_edges, map(set, combinations(range(12), 6)))
    )


def test_fewer_rows_than_shards(spark):
    assert_balanced_shards(
        assign_shards(
            documents(spark, [(1, "a"), (1, "a"), (2, None)]), 40, text_digest()
        ).collect(),
        40,
    )


def test_shard_assignment_on_sample_data(spark, data_root):
    assigned = shard_assignment(spark, str(data_root / "sf0.01")).collect()
    assert_balanced_shards(assigned, 40)
    assert len(assigned) == 1000 and all(
        len(shards) == 1 for shards in group_shards_by(assigned, "text_crc32").values()
    )


def test_write_shards_preserves_slot_order_across_files(spark, tmp_path):
    assigned_df = (
        spark.range(600)
        .selectExpr("int(id % 2) AS shard", "id DIV 2 AS slot")
        .repartition(5)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(assigned_df, str(tmp_path / "shards"))
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(300))
    with pytest.raises(AnalysisException):
        write_shards(assigned_df, str(tmp_path / "shards"))
