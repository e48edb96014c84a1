"""Market basket analysis. A basket is the set of distinct products in an order, ignoring quantities."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.money import safe_divide
from mostrador.operators.baskets import Baskets
from mostrador.operators.frames import union_all
from mostrador.operators.graphs import cooccurrence_pagerank
from mostrador.operators.scratch import materialize
from mostrador.plans.model import ModelSource, open_model
from mostrador.plans.sales import build_basket_items
from mostrador.session import shuffles_sized_for, run_concurrently


@contextmanager
def _open_baskets(spark: SparkSession, source: ModelSource) -> Iterator[Baskets]:
    """Yield the orders as baskets. Shuffles executed inside the block are sized so tasks do not grow with sales volume."""
    model = open_model(spark, source)
    with shuffles_sized_for(spark, model.line_count()):
        yield Baskets(build_basket_items(model.sales()))


def basket_pairs(
    spark: SparkSession, source: ModelSource, min_baskets: int = 5
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` orders, with lift and confidence in both directions."""
    with _open_baskets(spark, source) as baskets:
        pairs = baskets.frequent_pairs(min_baskets)
    return pairs.select(
        F.col("item_1").alias("product_a"),
        F.col("item_2").alias("product_b"),
        F.col("baskets").alias("together"),
        safe_divide("baskets", "baskets_1").alias("confidence_ab"),
        safe_divide("baskets", "baskets_2").alias("confidence_ba"),
        (
            safe_divide("baskets", "baskets_1")
            * safe_divide(baskets.count(), "baskets_2")
        ).alias("lift"),
    )


def frequent_itemsets(
    spark: SparkSession, source: ModelSource, min_baskets: int = 20, max_size: int = 4
) -> DataFrame:
    """Return itemsets of two to `max_size` products found in at least `min_baskets` orders, as bundle candidates."""
    with _open_baskets(spark, source) as baskets:
        itemsets_by_size = list(baskets.frequent_sets(min_baskets, max_size))
    itemsets = union_all(
        itemset_df.select(
            F.concat_ws(
                ",",
                *(
                    F.col(item_col).cast("string")
                    for item_col in itemset_df.columns[:size]
                ),
            ).alias("products"),
            F.lit(size).alias("set_size"),
            "baskets",
        )
        for size, itemset_df in enumerate(itemsets_by_size, start=2)
    )
    return itemsets.withColumn("support", safe_divide("baskets", baskets.count()))


def approx_similar_products(
    spark: SparkSession,
    source: ModelSource,
    min_jaccard: float = 0.2,
    min_orders: int = 10,
) -> DataFrame:
    """Return pairs of products with at least `min_orders` orders each and a Jaccard similarity of at least `min_jaccard`.

    Similarity is measured on each product's set of orders. The thresholds imply a minimum overlap, so every match
    is a frequent pair. With small baskets, counting those pairs is cheaper than MinHash and has no false negatives.
    Infrequent products are pruned before the join, as are pairs whose order counts differ too much.
    """
    min_overlap = max(1, math.floor(2 * min_orders * min_jaccard / (1 + min_jaccard)))
    with _open_baskets(spark, source) as baskets:
        pairs = baskets.frequent_pairs(
            min_overlap, min_item_baskets=min_orders, min_ratio=min_jaccard
        )
    return pairs.select(
        F.col("item_1").alias("product_a"),
        F.col("item_2").alias("product_b"),
        F.col("baskets").alias("shared_orders"),
        safe_divide("baskets", F.expr("baskets_1 + baskets_2 - baskets")).alias(
            "jaccard"
        ),
    ).filter(F.col("jaccard") >= min_jaccard)


def copurchase_rank(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return each sold product's degree and PageRank in the co-purchase graph, with edges weighted by shared orders."""
    with _open_baskets(spark, source) as baskets:
        degrees, pagerank_scores = run_concurrently(
            spark,
            lambda: materialize(baskets.neighbour_counts()),
            lambda: materialize(cooccurrence_pagerank(baskets.items)),
        )
    return degrees.join(pagerank_scores, "item").withColumnRenamed(
        "item", "product_key"
    )
