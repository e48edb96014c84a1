"""Assign documents to balanced shards that co-locate linked documents, using balanced label propagation.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs". Linked nodes start evenly
distributed, then iteratively move to the shard that holds most of their neighbours, subject to its capacity.
Nodes without a neighbour in their shard can move without increasing the edge cut, so they are used to rebalance the
shards at the end. Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.text import sql_name
from mostrador.llm.frames import (
    left_join_as_struct,
    materialize_and_cleanup,
    temp_column_name,
    stored,
)
from mostrador.operators.joins import lookup_join
from mostrador.operators.ranking import with_running_totals
from mostrador.operators.scratch import release


def _initialize_shards(
    nodes: DataFrame, edges: DataFrame, num_shards: int
) -> DataFrame:
    """Return each linked node with its `degree` and an initial `shard`, balancing weight across shards.

    A node's `leader` is the highest-degree node among itself and its neighbours. Nodes are ordered by leader and
    split into ranges of equal weight.
    """
    linked = stored(
        nodes.join(
            edges.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("degree")),
            "node",
        )
    )
    priority = F.struct("degree", "draw", "node")
    candidates = lookup_join(
        edges,
        linked.select(F.col("node").alias("dst"), priority.alias("leader")),
        "dst",
    )
    leaders = candidates.groupBy(F.col("src").alias("node")).agg(
        F.max("leader").alias("leader")
    )
    linked = linked.join(leaders, "node").withColumn(
        "leader", F.xxhash64(F.greatest("leader", priority))
    )
    ordered = with_running_totals(
        linked, [], ["leader", "draw", "node"], {"reach": F.col("weight")}
    )
    # As in `_shard_capacity`, the remainder goes to the first shards.
    midpoint = "(reach - weight / 2)"
    base_size = f"(reach_total DIV {num_shards})"
    remainder = f"reach_total % {num_shards}"
    shard_expr = f"int(greatest({midpoint} / ({base_size} + 1), try_divide({midpoint} - {remainder}, {base_size}))) AS shard"
    return ordered.selectExpr(
        *nodes.columns, "degree", shard_expr, "false AS has_moved"
    )


def _compute_neighbour_stats(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each linked node's neighbour counts in its current shard (`at_home`) and in its `best` shard (`at_best`).

    The best shard is the one holding the most neighbours, and `crowd` is the minimum degree among those neighbours.
    """
    neighbour_labels = labels.selectExpr(
        "node AS dst", "shard AS offer", "degree AS crowd"
    )
    votes = lookup_join(edges, neighbour_labels, "dst").groupBy(
        F.col("src").alias("node"), "offer"
    )
    votes = votes.agg(F.count("*").alias("votes"), F.min("crowd").alias("crowd")).join(
        labels, "node"
    )
    best = F.max(F.struct("votes", F.xxhash64("draw", "offer"), "offer", "crowd"))
    return votes.groupBy(*labels.columns).agg(
        F.sum(
            F.when(F.col("offer") == F.col("shard"), F.col("votes")).otherwise(0)
        ).alias("at_home"),
        best["votes"].alias("at_best"),
        best["offer"].alias("best"),
        best["crowd"].alias("crowd"),
    )


def _shard_capacity(shard: Column, num_shards: int, total_weight: int) -> Column:
    return F.lit(total_weight // num_shards) + (shard < total_weight % num_shards).cast(
        "long"
    )


def _select_moves(
    edges: DataFrame, state: DataFrame, num_shards: int, total_weight: int
) -> DataFrame | None:
    """Return the nodes to move in this iteration with their `target` shard, or None if there are none.

    When two neighbours are both candidates, the one with the higher degree is deferred. Every move therefore reduces
    the edge cut by its gain, which guarantees termination. A shard accepts nodes up to its capacity minus the weight
    of its nodes with no better shard, so full shards can swap nodes. Moves with the highest gain relative to group
    size (`crowd`) take priority, so that a group too large for the shard does not starve small ones.
    """
    has_gain = F.col("at_best") > F.col("at_home")
    priority = F.struct("degree", "draw", "node")
    free_capacity = _shard_capacity(F.col("shard"), num_shards, total_weight) - F.sum(
        F.when(~has_gain, F.col("weight")).otherwise(0)
    )
    capacity_by_shard = dict(state.groupBy("shard").agg(free_capacity).collect())
    target_capacity = F.lit(
        [capacity_by_shard.get(shard, 0) for shard in range(num_shards)]
    )[F.col("best")]
    candidates = state.filter(has_gain & (F.col("weight") <= target_capacity))
    if candidates.isEmpty():
        return None

    def build_moves() -> DataFrame:
        conflicts = lookup_join(
            edges,
            candidates.select(F.col("node").alias("dst"), priority.alias("turn")),
            "dst",
        )
        conflicts = conflicts.groupBy(F.col("src").alias("node")).agg(
            F.min("turn").alias("rival")
        )
        eligible = candidates.join(conflicts, "node", "left").filter(
            F.col("rival").isNull() | (priority < F.col("rival"))
        )
        eligible = eligible.selectExpr(
            "node", "weight", "draw", "best", "(at_best - at_home) / crowd AS gain"
        )
        ranked = with_running_totals(
            eligible,
            ["best"],
            [F.desc("gain"), "draw", "node"],
            {"arrived": F.col("weight")},
        )
        return ranked.filter(F.col("arrived") <= target_capacity).select(
            "node", F.col("best").alias("target")
        )

    return materialize_and_cleanup(build_moves)


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, num_shards: int, total_weight: int
) -> DataFrame:
    """Run label propagation until no node can move, and return the final `_compute_neighbour_stats` result."""
    labels = materialize_and_cleanup(
        lambda: _initialize_shards(nodes, edges, num_shards)
    )
    state = stored(_compute_neighbour_stats(edges, labels))
    while (moves := _select_moves(edges, state, num_shards, total_weight)) is not None:
        updated = state.join(moves, "node", "left").withColumns(
            {
                "shard": F.coalesce("target", "shard"),
                "has_moved": F.expr("has_moved OR target IS NOT NULL"),
            }
        )
        prev_state = state
        state = stored(_compute_neighbour_stats(edges, updated.select(*labels.columns)))
        release(prev_state, moves)
    return state


def _rebalance_shards(
    nodes: DataFrame, state: DataFrame, num_shards: int, total_weight: int
) -> DataFrame:
    """Assign each node its final `shard`.

    A node keeps its shard if it has a neighbour there and fits, with priority to those with the most such neighbours.
    All other nodes fill the remaining capacity.
    """

    def get_free_capacity(retained: DataFrame) -> list[int]:
        loads = dict(retained.groupBy("shard").agg(F.sum("weight")).collect())
        return [
            total_weight // num_shards
            + (shard < total_weight % num_shards)
            - loads.get(shard, 0)
            for shard in range(num_shards)
        ]

    retained = state.filter("at_home > 0").select(
        *nodes.columns, "shard", "at_home", "has_moved"
    )
    if min(free_capacity := get_free_capacity(retained)) < 0:
        # On ties, evict moved nodes first: they were accepted in place of nodes whose own moves then failed.
        retention_order = [F.desc("at_home"), "has_moved", "draw", "node"]
        ranked = with_running_totals(
            retained, ["shard"], retention_order, {"reach": F.col("weight")}
        )
        retained = stored(
            ranked.filter(
                F.col("reach")
                <= _shard_capacity(F.col("shard"), num_shards, total_weight)
            )
        )
        free_capacity = get_free_capacity(retained)

    # Bucket each unassigned node by the midpoint of its cumulative weight, with cumulative free capacity as the bounds.
    unassigned = nodes.join(retained.select("node"), "node", "left_anti").join(
        state.select("node", "best"), "node", "left"
    )
    unassigned = with_running_totals(
        unassigned,
        [],
        [F.col("best").asc_nulls_last(), "draw", "node"],
        {"reach": F.col("weight")},
    )
    midpoint = F.col("reach") - F.col("weight") / 2
    shard = F.size(
        F.filter(
            F.lit(list(accumulate(free_capacity[:-1]))).cast("array<long>"),
            lambda end: end <= midpoint,
        )
    )
    return retained.select(*nodes.columns, "shard").union(
        unassigned.select(*nodes.columns, shard.alias("shard"))
    )


def partition_graph(nodes: DataFrame, edges: DataFrame, num_shards: int) -> DataFrame:
    """Assign each node a `shard` and a `slot` in it, contiguous from 0, so that few `edges` (`src`, `dst`) are cut.

    Each node needs a unique `node` id, a positive integer `weight` and a pseudo-random long `draw`, which seeds its
    initial shard and orders the slots. Each shard's weight is within one node of the mean; with equal weights, counts
    differ by at most one. A group too large for a shard is split. Edges are undirected; self-loops, duplicate edges
    and unknown endpoints are ignored.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    nodes = nodes.select("node", "weight", "draw")
    both_directions = F.explode(
        F.array(
            F.struct("src", "dst"),
            F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
        )
    )

    def build_assignments() -> DataFrame:
        symmetric_edges = stored(
            edges.filter("src != dst")
            .select(both_directions.alias("ends"))
            .select("ends.*")
            .distinct()
        )
        total_weight = nodes.agg(F.sum("weight")).first()[0] or 0
        assigned = _rebalance_shards(
            nodes,
            _propagate_labels(nodes, symmetric_edges, num_shards, total_weight),
            num_shards,
            total_weight,
        )
        assigned = with_running_totals(
            assigned, ["shard"], ["draw", "node"], {"slot": F.lit(1)}
        )
        return assigned.select("node", "shard", (F.col("slot") - 1).alias("slot"))

    return materialize_and_cleanup(build_assignments)


def _row_hash(docs: DataFrame) -> Column:
    """Hash all columns of a row. Spark's hash skips nulls and rejects maps, so both are encoded explicitly."""
    columns = [(F.col(sql_name(name)), data_type) for name, data_type in docs.dtypes]
    values = (
        F.to_json(column) if "<" in data_type else column
        for column, data_type in columns
    )
    return F.xxhash64(*values, *(column.isNull() for column, _ in columns))


def _with_node_ids(df: DataFrame) -> DataFrame:
    """Add a `node` id built from each row's `content` hash and its row number among rows with the same hash.

    The order of identical rows does not matter. They are numbered within the task that read them and then offset,
    so a heavily duplicated row does not cause skew.
    """
    df = df.withColumn("task", F.shiftright("row", 33))
    preceding_tasks = (
        Window.partitionBy("content")
        .orderBy("task")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy("content", "task")
        .count()
        .withColumn("earlier", F.sum("count").over(preceding_tasks))
    )
    df = df.withColumn(
        "copy",
        F.row_number().over(Window.partitionBy("content", "task").orderBy("row")),
    )
    df = df.join(offsets.filter("earlier > 0"), ["content", "task"], "left")
    occurrence = F.col("copy") + F.coalesce("earlier", F.lit(0))
    node_id = F.unhex(
        F.concat(F.lpad(F.hex("content"), 16, "0"), F.lpad(F.hex(occurrence), 12, "0"))
    )
    return df.select("row", "group", "weight", node_id.alias("node"))


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: Column,
    weight: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based `shard` and a `slot` in it to `docs`, co-locating rows with the same `group` where possible.

    Without `weight`, row counts differ by at most one; with it, each shard's total is within one row of the mean, and
    a weight that is null or below 1 counts as 1. Slots are contiguous from 0, in a seeded random order. Every row gets
    its own slot, including duplicates. A row with a null group has no edges. Each row of a group is linked to the
    group's first row, so the edge count is linear in the group size. A group larger than a shard is split, as is
    about one group per shard when too few ungrouped rows remain to fill the spare capacity.

    The result depends only on the rows and the seed, not on row order or partitioning. Empty input returns no rows.
    Texts of any length are materialized once and shuffled once; all other steps operate on ids.
    """
    weight = F.lit(1) if weight is None else F.greatest(weight, F.lit(1))
    # Row ids depend on the task that generates them, so materialize them and use them only to join nodes back to rows.
    exprs = {
        "row": F.monotonically_increasing_id(),
        "content": _row_hash(docs),
        "group": group,
    }
    exprs["weight"] = weight.cast("long")
    temp_names = {column: temp_column_name() for column in exprs}
    docs = stored(
        docs.withColumns({temp_names[column]: expr for column, expr in exprs.items()})
    )

    def build_assignments() -> DataFrame:
        nodes = _with_node_ids(
            docs.select(
                *(F.col(name).alias(column) for column, name in temp_names.items())
            )
        )
        nodes = stored(nodes.withColumn("draw", F.xxhash64(F.lit(seed), "node")))
        grouped = nodes.filter(F.col("group").isNotNull())
        hubs = (
            grouped.groupBy("group")
            .agg(F.min("node").alias("dst"), F.count("*").alias("rows"))
            .filter("rows > 1")
        )
        edges = lookup_join(grouped, hubs, "group").select(
            F.col("node").alias("src"), "dst"
        )
        return (
            partition_graph(nodes, edges, num_shards)
            .join(nodes, "node")
            .select("row", "shard", "slot")
        )

    docs, lookup_col = left_join_as_struct(
        docs,
        {"row": F.col(temp_names["row"])},
        materialize_and_cleanup(build_assignments),
    )
    return docs.withColumns(
        {"shard": F.col(lookup_col)["shard"], "slot": F.col(lookup_col)["slot"]}
    ).drop(lookup_col, *temp_names.values())


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to `path` as Parquet, with one `shard=N` partition directory per shard.

    Rows are range-partitioned by shard and slot, so a large shard is written by many tasks, and reading its files in
    name order yields the slots in order. An empty shard has no directory. Fails if `path` already exists.
    """
    ordered = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
