"""Propensity models for order cancellation and customer repurchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.entities import (
    CANCELLED,
    CHANNELS,
    CUSTOMERS,
    IN_PROGRESS,
    ORDERS,
    SEGMENTS,
)
from mostrador.functions.dates import is_weekend
from mostrador.learning.classifier import predict_probability
from mostrador.operators.joins import lookup_join
from mostrador.operators.scratch import materialize
from mostrador.operators.timeline import with_age_days
from mostrador.plans.model import ModelSource, open_model

HOLDOUT_DAYS = 90


def cancellation_model(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Predict the cancellation probability of closed orders from the last ninety days, training on earlier ones.

    Uses only features known when an order is placed: channel, value, weekend flag and customer segment.
    """
    model = open_model(spark, source)
    closed_df = model.current(ORDERS).filter(
        F.col("fecha_pedido").isNotNull() & (F.col("estado_pedido") != IN_PROGRESS)
    )
    orders_df = materialize(
        lookup_join(
            closed_df,
            model.current(CUSTOMERS).select("customer_id", "segmento"),
            "customer_id",
            "left",
        ).select(
            *("order_id", "fecha_pedido", "canal_venta", "total_pedido", "segmento"),
            (F.col("estado_pedido") == CANCELLED).alias("cancelled"),
        )
    )
    features = [
        *(F.lower(F.trim("canal_venta")) == channel for channel in CHANNELS),
        *(F.col("segmento") == segment for segment in SEGMENTS),
        F.log1p(F.abs("total_pedido")),
        F.col("total_pedido").isNull(),
        is_weekend("fecha_pedido"),
    ]
    orders_df = with_age_days(orders_df, "fecha_pedido")
    is_holdout = F.col("age") < HOLDOUT_DAYS
    scored_df = predict_probability(
        orders_df.filter(~is_holdout),
        orders_df.filter(is_holdout),
        features,
        "cancelled",
    )
    return scored_df.select("order_id", "cancelled", "probability")


def _build_customer_features(purchase_days_df: DataFrame, cutoff_age: int) -> DataFrame:
    """Compute customer features as of `cutoff_age` days ago, labelled by any purchase in the next ninety days."""
    days_before_cutoff = F.col("age") - cutoff_age
    is_observed = days_before_cutoff >= 0
    return (
        purchase_days_df.groupBy("customer_key")
        .agg(
            F.min(F.when(is_observed, days_before_cutoff)).alias("recency_days"),
            F.max(F.when(is_observed, days_before_cutoff)).alias("tenure_days"),
            F.count_if(is_observed).alias("days"),
            F.count_if(is_observed & (days_before_cutoff < 2 * HOLDOUT_DAYS)).alias(
                "recent_days"
            ),
            F.bool_or(days_before_cutoff.between(-HOLDOUT_DAYS, -1)).alias(
                "bought_again"
            ),
        )
        .filter("days > 0")
    )


def repurchase_model(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Predict each customer's probability of purchasing in the last ninety days from their prior history.

    The model is trained on the same target one period earlier, so no labels leak from after the cutoff.
    """
    days_df = with_age_days(
        materialize(
            open_model(spark, source).sales().select("customer_key", "fecha").distinct()
        ),
        "fecha",
    )
    recency_to_interval_ratio = (
        F.col("recency_days") * F.col("days") / (F.col("tenure_days") + 1)
    )
    features = [
        F.col("recency_days"),
        *map(
            F.log1p,
            (
                "recency_days",
                "tenure_days",
                "days",
                "recent_days",
                recency_to_interval_ratio,
            ),
        ),
    ]
    train_df = materialize(_build_customer_features(days_df, 2 * HOLDOUT_DAYS))
    scored_df = predict_probability(
        train_df,
        _build_customer_features(days_df, HOLDOUT_DAYS),
        features,
        "bought_again",
    )
    return scored_df.select(
        "customer_key", "recency_days", "bought_again", "probability"
    )
