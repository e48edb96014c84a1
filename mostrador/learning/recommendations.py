"""Recommending products that a customer has not bought yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators.joins import lookup_join
from mostrador.operators.ranking import with_running_totals, top_k_per_group
from mostrador.operators.scratch import materialize
from mostrador.operators.timeline import with_age_days
from mostrador.plans.model import ModelSource, open_model
from mostrador.session import shuffles_sized_for

HOLDOUT_DAYS = 90
# Pseudo-count that smooths each customer's preferences towards global popularity.
PRIOR_PURCHASES = 5
RANKS_PER_CHUNK = 32


def _expand_to_candidate_pools(df: DataFrame) -> DataFrame:
    """Emit each row once for its subcategory pool and once for the global pool. `shelf` is the pool ID, null if global."""
    pool_id = F.explode(F.array(F.xxhash64("subcategoria"), F.lit(None)))
    return df.withColumn("shelf", pool_id).drop("subcategoria")


def recommend(purchases_df: DataFrame, k: int) -> DataFrame:
    """Return the top `k` unpurchased products per customer, given distinct (customer, product, subcategory) rows.

    Each customer is modelled as a mixture of the subcategories they bought from, weighted by purchase count, and
    the global pool of all products. Within a pool, products are weighted by their number of buyers. The best
    unpurchased products are therefore among the pool's `k + n` most popular, where `n` is the number the customer
    bought from it. Only those candidates are scored, which is exact and scales linearly with the purchases.
    """
    products_df = purchases_df.groupBy("product_key", "subcategoria").agg(
        F.count("*").alias("buyers")
    )
    measures = {"rank": F.lit(1), "reach": F.col("buyers")}
    pools_df = with_running_totals(
        _expand_to_candidate_pools(products_df),
        ["shelf"],
        [F.desc("buyers"), "product_key"],
        measures,
    )

    affinity_df = (
        _expand_to_candidate_pools(purchases_df)
        .groupBy("customer_key", "shelf")
        .agg(F.count("*").alias("bought"))
    )
    max_rank = F.col("bought") + k
    # Join customers to chunks of each pool, so the join sorts a row per customer and chunk instead of per candidate.
    chunk = F.floor((F.col("rank") - 1) / RANKS_PER_CHUNK).alias("chunk")
    ranked = F.sort_array(
        F.collect_list(F.struct("rank", "product_key", "buyers"))
    ).alias("ranked")
    chunks_df = pools_df.groupBy("shelf", "reach_total", chunk).agg(ranked)
    customer_chunks_df = affinity_df.withColumn(
        "chunk",
        F.explode(F.sequence(F.lit(0), F.floor((max_rank - 1) / RANKS_PER_CHUNK))),
    )
    slice_length = F.least(
        max_rank - F.col("chunk") * RANKS_PER_CHUNK, F.lit(RANKS_PER_CHUNK)
    ).cast("int")
    affinity_weight = F.when(F.col("shelf").isNull(), 0).otherwise(
        F.col("bought") / F.col("reach_total")
    )
    prior_weight = F.lit(PRIOR_PURCHASES) / purchases_df.agg(F.count("*")).scalar()
    candidates_df = (
        lookup_join(customer_chunks_df, chunks_df, ["shelf", "chunk"], nulls_match=True)
        .select(
            "customer_key",
            "shelf",
            "bought",
            "reach_total",
            F.inline(F.slice("ranked", 1, slice_length)),
        )
        .select(
            "customer_key",
            "product_key",
            (F.col("buyers") * (affinity_weight + prior_weight)).alias("score"),
        )
        # A candidate appears at most twice, so map-side aggregation would hold them all in memory for little gain.
        .repartition("customer_key", "product_key")
        .groupBy("customer_key", "product_key")
        .agg(F.max("score").alias("score"))
        .join(purchases_df, ["customer_key", "product_key"], "left_anti")
    )
    top_k_df = top_k_per_group(
        candidates_df, ["customer_key"], k, F.desc("score"), "product_key"
    )
    return top_k_df.select("customer_key", "position", "product_key")


def product_recommendations(
    spark: SparkSession, source: ModelSource, k: int = 10
) -> DataFrame:
    """Recommend `k` new products to each customer, holding out the last ninety days of sales from training."""
    model = open_model(spark, source)
    purchases_df = (
        model.sales()
        .groupBy("customer_key", "product_key", "subcategoria")
        .agg(F.min("fecha").alias("first_day"), F.max("fecha").alias("last_day"))
    )
    with shuffles_sized_for(spark, model.line_count()):
        train_df = with_age_days(
            materialize(purchases_df), "first_day", latest="last_day"
        ).filter(F.col("age") >= HOLDOUT_DAYS)
        return materialize(
            recommend(train_df.select("customer_key", "product_key", "subcategoria"), k)
        )
