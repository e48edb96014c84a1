"""Customer segmentation and community detection on co-purchased products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators.baskets import Baskets
from mostrador.operators.graphs import louvain_communities
from mostrador.operators.joins import lookup_join
from mostrador.operators.scratch import materialize
from mostrador.plans.model import ModelSource, open_model
from mostrador.plans.sales import build_basket_items
from mostrador.reports.customers import compute_rfm

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def _find_nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the squared `distance` from `point` to the nearest centroid and its index, `cluster`."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids):
        distance_expr = " + ".join(
            f"pow(point[{axis}] - ({value:.17e}), 2)"
            for axis, value in enumerate(centroid)
        )
        candidates.append(
            f"struct({distance_expr} AS distance, {cluster_id} AS cluster)"
        )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def k_means(
    points_df: DataFrame, k: int, seed: int = 0, max_iter: int = 1000
) -> DataFrame:
    """Add a `cluster` from 0 to k - 1 based on the `point` array. No cluster is empty given k distinct points."""
    if points_df.isEmpty():
        return points_df.withColumn("cluster", F.lit(0))
    features_df = points_df.select(array_to_vector("point").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter + 1, tol=1e-3).fit(features_df)
    if model.summary.numIter > max_iter:
        raise ArithmeticError(
            f"The cluster centres were still moving after {max_iter} steps"
        )
    centroids = [
        center
        for center, size in zip(
            model.clusterCenters(), model.summary.clusterSizes, strict=False
        )
        if size
    ]
    # Random initialization can miss rare points and leave clusters empty, so reseed those from the farthest points.
    while len(centroids) < k:
        distance, point = points_df.agg(
            F.max(F.struct(_find_nearest_centroid(centroids)["distance"], "point"))
        ).first()[0]
        if distance < 1e-18:
            break
        centroids.append(point)
    return points_df.withColumn(
        "cluster", _find_nearest_centroid(sorted(map(tuple, centroids)))["cluster"]
    )


def customer_clusters(
    spark: SparkSession, source: ModelSource, k: int = 5
) -> DataFrame:
    """Cluster purchasing customers into `k` segments by standardized log recency, frequency and monetary value (RFM).

    Clusters are numbered from most to least recently active.
    """
    rfm_df = compute_rfm(open_model(spark, source).sales())
    log_features = [F.log1p(column) for column in RFM_COLUMNS]
    stats = rfm_df.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    scaled_features = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(log_features, stats, strict=True)
    ]
    return k_means(rfm_df.withColumn("point", F.array(*scaled_features)), k).drop(
        "point"
    )


def product_communities(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Detect Louvain communities of sold products that co-occur in orders more often than expected by chance.

    Each order has one edge to each of its products, regardless of order size. A community's ID is its lowest product
    key. `cohesion` is the share of an order's other products that belong to the product's community, averaged over
    the multi-product orders containing it. It is null for products that were only ever bought alone.
    """
    baskets = Baskets(build_basket_items(open_model(spark, source).sales()))
    members_df = materialize(
        louvain_communities(baskets.graph()).select("node", "community")
    )
    cohesion_df = baskets.cohesion(
        members_df.withColumnRenamed("node", "item")
    ).withColumnRenamed("item", "node")
    communities_df = members_df.groupBy("community").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    return (
        baskets.items.selectExpr("item AS node")
        .distinct()
        .join(lookup_join(members_df, communities_df, "community"), "node", "left")
        .join(cohesion_df, "node", "left")
        .selectExpr(
            "node AS product_key",
            "coalesce(lowest, node) AS community_id",
            "coalesce(size, 1) AS community_size",
            "cohesion",
        )
    )
