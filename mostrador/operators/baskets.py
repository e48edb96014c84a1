"""Exact item co-occurrence counts that scale even when some baskets contain a large fraction of all items."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.operators.joins import lookup_join
from mostrador.operators.scratch import materialize

BLOCK_ITEMS = 256
MASK_BITS = 63
NEIGHBOUR_MASK_BITS = 8


class Baskets:
    """Distinct (`basket`, `item`) rows, materialized once for co-occurrence counting.

    Itemsets are enumerated only within unmasked baskets and are pre-aggregated before the shuffle.
    The largest baskets are never expanded: each item gets a bitmask of those that contain it, and
    co-occurrences there are counted from the shared bits. Any other basket with more than
    `block_size` items is split into blocks to distribute its itemsets across tasks.
    """

    def __init__(self, items: DataFrame, block_size: int = BLOCK_ITEMS):
        self.items = materialize(items.select("basket", "item"))
        sizes = self.items.groupBy("basket").count()
        self._large = materialize(
            sizes.filter(F.col("count") > block_size).withColumn(
                "blocks", F.ceil(F.col("count") / block_size)
            )
        )
        largest = self._large.orderBy(F.desc("count"), "basket").limit(MASK_BITS)
        self._largest = [row.basket for row in largest.collect()]

    def count(self) -> Column:
        """Return the number of baskets as a scalar subquery."""
        return self.items.agg(F.count_distinct("basket")).scalar()

    def item_counts(self) -> DataFrame:
        """Count the `baskets` that contain each `item`."""
        return self.items.groupBy("item").agg(F.count("*").alias("baskets"))

    def _split(
        self, max_masked_baskets: int, min_support: int = 1
    ) -> tuple[DataFrame, DataFrame]:
        """Return the bitmasks of items in at least `min_support` baskets, and those items' rows in unmasked baskets."""
        masked_baskets = self._largest[:max_masked_baskets]
        bits = [
            F.when(F.col("basket") == basket, 1 << bit)
            for bit, basket in enumerate(masked_baskets)
        ]
        df = self.items.withColumn("bit", F.coalesce(*bits, F.lit(0)).cast("bigint"))
        masks = df.groupBy("item").agg(
            F.count("*").alias("support"), F.bit_or("bit").alias("mask")
        )
        masks = masks.filter(F.col("support") >= min_support)
        unmasked = lookup_join(
            lookup_join(df.filter("bit = 0"), masks, "item"),
            self._large,
            "basket",
            "left",
        )
        columns = (
            "basket",
            "coalesce(blocks, 1) AS blocks",
            "mask",
            "support",
            "item AS item_1",
        )
        return masks, unmasked.selectExpr(*columns)

    @staticmethod
    def _extend(itemsets: DataFrame, size: int, min_ratio: float = 0.0) -> DataFrame:
        """Generate candidates of `size` + 1 items by self-joining a basket's itemsets that differ only in the last.

        If `min_ratio` is set, the ratio of the lower to the higher support of the first two items must reach it.
        """
        join_keys = ["basket", *(f"item_{position}" for position in range(1, size))]
        last_col = f"item_{size}"
        added_col = f"item_{size + 1}"
        left = itemsets.withColumn("block", F.pmod(F.xxhash64(last_col), "blocks"))
        right = itemsets.select(
            *join_keys,
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
            F.col(last_col).alias(added_col),
            F.col("mask").alias("added_mask"),
            F.col("support").alias("added_support"),
        )
        meets_min_ratio = (
            F.least("support", "added_support") / F.greatest("support", "added_support")
            >= min_ratio
        )
        return (
            left.join(right, [*join_keys, "block"])
            .filter(
                (F.col(last_col) < F.col(added_col))
                & (meets_min_ratio if min_ratio else F.lit(True))
            )
            .withColumn("mask", F.col("mask").bitwiseAND(F.col("added_mask")))
            .drop("block", "added_mask", "added_support")
        )

    def frequent_sets(
        self,
        min_support: int,
        max_size: int,
        min_item_baskets: int = 1,
        min_ratio: float = 0.0,
    ) -> Iterator[DataFrame]:
        """Yield the itemsets `item_1` < `item_2` < ... in at least `min_support` `baskets`, for sizes 2 to `max_size`.

        As in Apriori, only frequent itemsets are extended, with one self-join per size, and only by an item that forms
        a frequent pair with their last item. Fewer than `min_support` baskets are masked, so every frequent itemset
        still occurs in an unmasked one. Items in fewer than `min_item_baskets` baskets are pruned before the self-join,
        and a pair is skipped if the ratio of its items' lower to higher support is below `min_ratio`.
        """
        _, itemsets = self._split(min_support - 1, max(min_support, min_item_baskets))
        pairs = None
        for size in range(2, max_size + 1):
            item_cols = [f"item_{position}" for position in range(1, size + 1)]
            candidates = self._extend(materialize(itemsets), size - 1, min_ratio)
            if pairs:
                candidates = lookup_join(
                    candidates, pairs.toDF(*item_cols[-2:]), item_cols[-2:], "left_semi"
                )
            if size < max_size:
                candidates = materialize(candidates)
            frequent = materialize(
                candidates.groupBy(*item_cols, "mask")
                .count()
                .select(
                    *item_cols, (F.col("count") + F.bit_count("mask")).alias("baskets")
                )
                .filter(F.col("baskets") >= min_support)
            )
            yield frequent
            pairs = pairs or frequent.select(*item_cols)
            itemsets = lookup_join(
                candidates, frequent.select(*item_cols), item_cols, "left_semi"
            )

    def graph(self) -> DataFrame:
        """Contract the basket-item graph into weighted edges (`src`, `dst`) between items, including self-loops.

        Each basket with at least two items is a node with an edge to each of them. That node is merged into its rarest
        item, the community with the highest modularity gain for it. This avoids enumerating pairs, and a basket's
        total edge weight equals its item count.
        """
        by_basket = lookup_join(self.items, self.item_counts(), "item").groupBy(
            "basket"
        )
        anchors = by_basket.agg(
            F.min(F.struct("baskets", "item"))["item"].alias("anchor"),
            F.count("*").alias("size"),
        )
        anchor_edges = lookup_join(self.items, anchors.filter("size > 1"), "basket")
        endpoints = (
            F.least("item", "anchor").alias("src"),
            F.greatest("item", "anchor").alias("dst"),
        )
        return anchor_edges.groupBy(*endpoints).agg(F.count("*").alias("weight"))

    def cohesion(self, memberships: DataFrame) -> DataFrame:
        """Compute, per `item` in `memberships`, the mean fraction of its baskets' other items in its `community`.

        This aggregates the baskets directly, without enumerating pairs. Single-item baskets are excluded.
        """
        df = lookup_join(self.items, memberships.select("item", "community"), "item")
        community_counts = materialize(
            df.groupBy("basket", "community").agg(F.count("*").alias("together"))
        )
        sizes = (
            self.items.groupBy("basket")
            .agg(F.count("*").alias("size"))
            .filter("size > 1")
        )
        shares = lookup_join(community_counts, sizes, "basket")
        # Cast to decimal so that the sum does not depend on aggregation order.
        shares = shares.selectExpr(
            "basket",
            "community",
            "CAST((together - 1) / (size - 1) AS decimal(13, 12)) share",
        )
        df = lookup_join(df, shares, ["basket", "community"])
        return df.groupBy("item").agg(F.avg("share").cast("double").alias("cohesion"))

    def frequent_pairs(
        self, min_support: int, min_item_baskets: int = 1, min_ratio: float = 0.0
    ) -> DataFrame:
        """Return frequent pairs `item_1` < `item_2` with pair support `baskets` and item support `baskets_<n>`."""
        pairs = next(self.frequent_sets(min_support, 2, min_item_baskets, min_ratio))
        for position in (1, 2):
            counts = self.item_counts().selectExpr(
                f"item AS item_{position}", f"baskets AS baskets_{position}"
            )
            pairs = lookup_join(pairs, counts, f"item_{position}")
        return pairs

    def neighbour_counts(self) -> DataFrame:
        """Count the `neighbours` of each `item`: the distinct other items that share a basket with it."""
        masks, unmasked = self._split(NEIGHBOUR_MASK_BITS)
        masks = materialize(masks)
        # There are at most 2**8 distinct masks, and items with overlapping masks are all neighbours.
        count_by_mask = dict(
            masks.filter("mask != 0").groupBy("mask").count().collect()
        )
        masked_counts = [
            (
                sum(count for other, count in count_by_mask.items() if other & mask) - 1
                if mask in count_by_mask
                else 0
            )
            for mask in range(max(count_by_mask, default=0) + 1)
        ]
        pairs = (
            self._extend(materialize(unmasked), 1)
            .filter("mask = 0")
            .select("item_1", "item_2")
            .distinct()
        )
        unmasked_counts = (
            pairs.select(F.explode(F.array("item_1", "item_2")).alias("item"))
            .groupBy("item")
            .count()
        )
        neighbours = F.lit(masked_counts)[F.col("mask").cast("int")] + F.coalesce(
            "count", F.lit(0)
        )
        return masks.join(unmasked_counts, "item", "left").select(
            "item", neighbours.alias("neighbours")
        )
