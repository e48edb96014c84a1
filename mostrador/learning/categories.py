"""Product category imputation from name, supplier and price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.entities import PRODUCTS
from mostrador.operators.joins import lookup_join
from mostrador.operators.scratch import materialize
from mostrador.plans.model import ModelSource, open_model

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A feature votes only for labels covering at least this share of its products, which bounds the votes per feature.
MIN_SHARE = 0.2
# Raising shares to this power lets one highly predictive feature outweigh many weak ones.
VOTE_EXPONENT = 4


def _extract_features() -> Column:
    """Build an array of distinct features: name tokens, the tagged first token, supplier and log2 price bucket."""
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce("nombre_producto", F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    extra_features = [
        F.concat(F.lit("first word:"), F.get(tokens, 0)),
        F.concat(F.lit("supplier:"), "proveedor"),
        F.concat(
            F.lit("price class:"), F.floor(F.log2("precio_unitario")).cast("string")
        ),
    ]
    return F.array_compact(F.array_union(tokens, F.array(*extra_features)))


def _leave_one_out_majority_label(products_df: DataFrame) -> Column:
    """Return the most frequent label excluding the current row, or null if none. Ties go to the smallest label."""
    label_counts_df = (
        products_df.filter("categoria IS NOT NULL").groupBy("categoria").count()
    )
    candidates = []
    for label, count in (
        label_counts_df.orderBy(F.desc("count"), "categoria").limit(2).collect()
    ):
        leave_one_out_count = count - F.col("categoria").eqNullSafe(label).cast(
            "bigint"
        )
        candidates.append(
            F.struct(
                (-leave_one_out_count).alias("rarity"), F.lit(label).alias("label")
            )
        )
    if not candidates:
        return F.lit(None).cast("string")
    best = F.array_min(F.array(*candidates))
    return F.when(best["rarity"] < 0, best["label"])


def predict_categories(products_df: DataFrame) -> DataFrame:
    """Add a `predicted` category by weighted voting over the labels of other products that share a feature.

    The model is a table of counts, so subtracting a product's own label gives an exact leave-one-out prediction.
    """
    products_df = materialize(
        products_df.select(
            "product_id", "categoria", _extract_features().alias("clues")
        )
    )
    features_df = products_df.select(
        "product_id", "categoria", F.explode("clues").alias("clue")
    )
    counts_df = (
        features_df.filter("categoria IS NOT NULL")
        .groupBy("clue", F.col("categoria").alias("label"))
        .count()
    )
    stats_df = lookup_join(
        counts_df,
        counts_df.groupBy("clue").agg(F.sum("count").alias("labelled")),
        "clue",
    ).filter(F.col("count") >= MIN_SHARE * (F.col("labelled") - 1))
    label_count = F.col("count") - F.col("categoria").eqNullSafe(F.col("label")).cast(
        "int"
    )
    total_count = F.col("labelled") - F.col("categoria").isNotNull().cast("int")
    # Integer votes make the sum independent of order, so tie-breaking is deterministic.
    vote = (F.pow(label_count / (total_count + 1), VOTE_EXPONENT) * 1e9).cast("bigint")
    top_df = (
        lookup_join(features_df, stats_df, "clue")
        .filter((label_count > 0) & (label_count >= MIN_SHARE * total_count))
        .groupBy("product_id", "label")
        .agg(F.sum(vote).alias("votes"))
        .groupBy("product_id")
        .agg(F.min(F.struct(-F.col("votes"), "label"))["label"].alias("winner"))
    )
    predicted = F.coalesce("winner", _leave_one_out_majority_label(products_df))
    return products_df.join(top_df, "product_id", "left").select(
        "product_id", "categoria", predicted.alias("predicted")
    )


def category_fill(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Impute missing product categories. An existing category that differs from `predicted` may be mislabelled."""
    predictions_df = predict_categories(open_model(spark, source).current(PRODUCTS))
    return predictions_df.withColumn("filled", F.coalesce("categoria", "predicted"))
