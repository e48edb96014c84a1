"""Iterative graph algorithms using joins and aggregations. Each iteration is materialized and replaces the last."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from mostrador.operators.joins import lookup_join
from mostrador.operators.scratch import materialize, release

DAMPING_FACTOR = 0.85
MIN_STEP_SHARE = 0.02
BLOCK_STRENGTH = 10_000


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    pairs = F.explode(
        F.array(
            F.struct("src", "dst"),
            F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
        )
    )
    return (
        edges.withColumn("ends", pairs)
        .drop("src", "dst")
        .select("ends.*", "*")
        .drop("ends")
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return lookup_join(
        edges, edges.groupBy("src").agg(F.min("dst").alias("lowest")), "src"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` of an undirected graph (`src`, `dst`) with the lowest node in its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond". The iteration count grows with the logarithm of the longest path, and
    the edge count never increases.
    """
    # Invariant: every edge points from a higher node id to a lower one.
    edges = edges.filter("src != dst").selectExpr(
        "greatest(src, dst) AS src", "least(src, dst) AS dst"
    )
    edges = materialize(edges.distinct())
    while not _is_forest_of_stars(edges):
        large_stars = _with_min_neighbour(_symmetrize_edges(edges)).filter("dst > src")
        relinked = large_stars.selectExpr(
            "dst AS src", "least(src, lowest) AS dst"
        ).distinct()
        small_stars = _with_min_neighbour(relinked).selectExpr(
            "if(dst = lowest, src, dst) AS src", "lowest AS dst"
        )
        previous_edges = edges
        edges = materialize(small_stars.distinct())
        release(previous_edges)
    roots = edges.selectExpr("dst AS node", "dst AS component").distinct()
    return edges.selectExpr("src AS node", "dst AS component").union(roots)


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("src")
        .agg(F.count("*").alias("edges"), F.min("dst").alias("lowest"))
    )
    return degrees.filter("lowest < src AND edges > 1").isEmpty()


def cooccurrence_pagerank(items: DataFrame, tolerance: float = 2e-4) -> DataFrame:
    """Compute the PageRank `score` of each `item` in the co-occurrence graph, with one edge per shared `basket`.

    Edges are never enumerated: an item's incoming rank is the sum, over its baskets, of the other
    items' contributions. This costs one row per (`basket`, `item`) regardless of basket size.

    With edge weights W and weighted degrees D, the scores are proportional to D x, where
    (D - DAMPING_FACTOR * W) x = 1. The matrix is symmetric, so the conjugate gradient method solves it
    in far fewer passes than power iteration. Once no residual exceeds `tolerance`, the relative error
    of each score is at most twice `tolerance`.
    """
    multi_item_baskets = items.groupBy("basket").count().filter("count > 1")
    links = materialize(lookup_join(items, multi_item_baskets, "basket"))
    nodes = links.groupBy("item").agg(
        F.sum(F.col("count") - 1).alias("degree"), F.count("*").alias("baskets")
    )

    def apply_matrix(state: DataFrame) -> DataFrame:
        """Add `guess`, the residual preconditioned by degree, and `image`, its matrix-vector product."""
        state = state.withColumn("guess", F.col("residual") / F.col("degree"))
        sent = (
            lookup_join(links, state.select("item", "guess"), "item")
            .groupBy("basket")
            .agg(F.sum("guess").alias("sent"))
        )
        received = (
            lookup_join(links, sent, "basket")
            .groupBy("item")
            .agg(F.sum("sent").alias("received"))
        )
        product_sql = (
            f"degree * guess - {DAMPING_FACTOR}D * (received - baskets * guess)"
        )
        return materialize(
            state.join(received, "item")
            .withColumn("image", F.expr(product_sql))
            .drop("received")
        )

    initial_state = materialize(nodes).selectExpr(
        "*", "0D AS x", "1D AS residual", "0D AS path", "0D AS path_image"
    )
    state = apply_matrix(initial_state)
    previous = None
    while True:
        max_residual, gamma, delta = state.selectExpr(
            "max(abs(residual))", "sum(residual * guess)", "sum(image * guess)"
        ).first()
        if max_residual is None or max_residual <= tolerance:
            break
        if not all(map(math.isfinite, (max_residual, gamma, delta))):
            raise ArithmeticError("The PageRank residuals are no longer finite")
        # The Chronopoulos-Gear recurrences need only one aggregation per iteration. `path` is the search direction.
        beta = gamma / previous[0] if previous else 0.0
        alpha = (
            gamma / (delta - beta * gamma / previous[1]) if previous else gamma / delta
        )
        previous = gamma, alpha
        previous_state, state = state, apply_matrix(
            state.withColumn("path", F.col("guess") + beta * F.col("path"))
            .withColumn("path_image", F.col("image") + beta * F.col("path_image"))
            .withColumn("x", F.col("x") + alpha * F.col("path"))
            .withColumn("residual", F.col("residual") - alpha * F.col("path_image"))
        )
        release(previous_state)
    release(links)

    # An isolated item receives only the uniform teleport term, which is 1 before normalization.
    weights = items.select("item").distinct().join(state, "item", "left")
    weights = weights.selectExpr("item", "coalesce(degree * x, 1D) AS weight")
    return weights.select(
        "item", (F.col("weight") / weights.agg(F.sum("weight")).scalar()).alias("score")
    )


def _evaluate_moves(
    edges: DataFrame, memberships: DataFrame, total_volume: int
) -> tuple[DataFrame, int, int]:
    """Find each node's `best` candidate community and the `gain` of moving to it.

    Also returns an integer score, monotonic in modularity for a given graph, and the number of nodes with a
    positive gain. Each edge must include the `strength` of its source node.
    """
    volumes = memberships.groupBy("community").agg(F.sum("strength").alias("volume"))
    memberships = lookup_join(memberships, volumes, "community")
    # One task reduces a node's candidates to the best one. Hub nodes are salted across several tasks to avoid skew.
    salt = F.pmod(
        F.xxhash64("community"), F.expr(f"abs(strength) DIV {BLOCK_STRENGTH} + 1")
    )
    # Add each node's current community as a zero-weight candidate, so that staying is compared with moving.
    candidates = (
        lookup_join(
            edges.filter("src != dst"),
            memberships.selectExpr("node AS dst", "community", "volume"),
            "dst",
        )
        .selectExpr(
            "src AS node", "community", "volume", "weight", "strength", "false AS stays"
        )
        .union(
            memberships.selectExpr(
                "node",
                "community",
                "volume",
                "0L AS weight",
                "strength",
                "true AS stays",
            )
        )
        .withColumn("block", salt)
        .repartition("node", "block")
        .groupBy("node", "block", "strength", "community", "volume")
        .agg(F.sum("weight").alias("weight"), F.bool_or("stays").alias("stays"))
    )
    move_score_sql = f"weight - double(strength) * (volume - if(stays, strength, 0)) / {total_volume}"
    candidates = candidates.selectExpr("*", f"{move_score_sql} AS worth")
    best_moves = candidates.groupBy("node", "strength").agg(
        F.expr("max(struct(worth, stays, community)) AS best"),
        *(
            F.expr(f"max(if(stays, {name}, NULL)) AS {name}")
            for name in ("community", "worth", "weight", "volume")
        ),
    )
    metrics = Observation()
    best_moves = best_moves.observe(
        metrics,
        F.expr("sum(weight) AS inside"),
        F.expr(
            "string(sum(CAST(strength AS decimal(19)) * CAST(volume AS decimal(18)))) AS expected"
        ),
        F.expr("count_if(best.worth > worth) AS restless"),
    )
    columns = (
        "node",
        "strength",
        "community",
        "best.community AS best",
        "best.worth - worth AS gain",
    )
    state, (internal_weight, expected, num_movable) = (
        materialize(best_moves.selectExpr(*columns)),
        metrics.get.values(),
    )
    return state, total_volume * internal_weight - int(expected), num_movable


def _run_local_moves(edges: DataFrame) -> DataFrame | None:
    """Run Louvain local moves from singletons. Return each `node`'s `community`, or None if modularity cannot improve.

    Each iteration moves a different two-thirds sample of the nodes to keep neighbours from oscillating. An iteration
    that does not improve modularity is rolled back. Until one succeeds, the sample is halved on each retry, down to
    the single best node. Once an iteration adds less than `MIN_STEP_SHARE` of the total improvement so far, further
    optimization is left to the coarsened graph at the next level.
    """
    strengths = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    memberships = materialize(strengths.withColumn("community", F.col("node")))
    if not (total_volume := memberships.agg(F.sum("strength")).first()[0]):
        release(memberships)
        return None
    edges = materialize(
        lookup_join(edges, memberships.selectExpr("node AS src", "strength"), "src")
    )
    state, score, num_movable = _evaluate_moves(edges, memberships, total_volume)
    release(memberships)
    initial_score = score
    sample_fraction = 2 / 3
    has_improved = False
    for iteration in itertools.count():
        if not num_movable:
            break
        is_single_move = sample_fraction * num_movable < 2
        should_move = F.pmod(
            F.xxhash64("node", F.lit(iteration)), F.lit(1 << 40)
        ) < sample_fraction * (1 << 40)
        if is_single_move:
            should_move = (
                F.col("node")
                == state.agg(F.max(F.struct("gain", "node"))["node"]).scalar()
            )
        community = F.when(should_move, F.col("best")).otherwise(F.col("community"))
        trial_memberships = state.select(
            "node", "strength", community.alias("community")
        )
        trial_state, trial_score, trial_num_movable = _evaluate_moves(
            edges, trial_memberships, total_volume
        )
        release(state if trial_score > score else trial_state)
        if trial_score > score:
            has_converged = trial_score - score < MIN_STEP_SHARE * (
                trial_score - initial_score
            )
            state = trial_state
            score = trial_score
            num_movable = trial_num_movable
            has_improved = True
            if has_converged:
                break
        elif has_improved or is_single_move:
            break
        else:
            sample_fraction /= 2
    release(edges)
    if has_improved:
        return state
    release(state)
    return None


def _with_edge_communities(edges: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add the communities of each edge's endpoints as `src_community` and `dst_community`."""
    for side in ("src", "dst"):
        edges = lookup_join(
            edges,
            memberships.selectExpr(f"node AS {side}", f"community AS {side}_community"),
            side,
        )
    return edges


def louvain_communities(edges: DataFrame) -> DataFrame:
    """Assign a Louvain `community` to each `node` of an undirected graph (`src`, `dst`, integer `weight`).

    Nodes are grouped into communities, which become the nodes of a coarsened graph, until no merge of two
    communities improves modularity. Every accepted step improves it, so no iteration or level limit is needed.
    `cohesion` is the fraction of a node's edge weight that stays within its community.
    """
    level_edges = edges = materialize(_symmetrize_edges(edges))
    labels = edges.selectExpr("src AS node", "src AS community").distinct()
    while (level_labels := _run_local_moves(level_edges)) is not None:
        stale_dfs = [
            df for df in (labels, level_edges, level_labels) if df is not edges
        ]
        labels = lookup_join(
            labels.toDF("node", "part"),
            level_labels.selectExpr("node AS part", "community"),
            "part",
        )
        labels = materialize(labels.select("node", "community"))
        grouped_edges = _with_edge_communities(level_edges, level_labels).groupBy(
            "src_community", "dst_community"
        )
        level_edges = materialize(
            grouped_edges.agg(F.sum("weight")).toDF("src", "dst", "weight")
        )
        release(*stale_dfs)
    if level_edges is not edges:
        release(level_edges)
    internal_weight = F.sum(
        F.when(
            F.col("src_community") == F.col("dst_community"), F.col("weight")
        ).otherwise(0)
    )
    return (
        _with_edge_communities(edges, labels)
        .groupBy(F.col("src").alias("node"), F.col("src_community").alias("community"))
        .agg((internal_weight / F.sum("weight")).alias("cohesion"))
    )
