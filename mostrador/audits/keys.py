"""Key integrity audits: duplicate ids and orphaned foreign keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.entities import (
    AUDIT_TIME,
    CUSTOMERS,
    ENTITIES,
    LINES,
    ORDERS,
    PRODUCTS,
    Entity,
)
from mostrador.operators.frames import union_all
from mostrador.operators.joins import lookup_join
from mostrador.operators.quality import is_valid
from mostrador.plans.model import Model, ModelSource, open_model
from mostrador.plans.tables import FACT
from mostrador.sources.raw import DELIVERY_COLUMN

# (child, parent) entities of each foreign key. The child's column has the same name as the parent's key.
RELATIONS = {
    "order_customer": (ORDERS, CUSTOMERS),
    "line_order": (LINES, ORDERS),
    "line_product": (LINES, PRODUCTS),
}


def _find_duplicate_keys(clean_df: DataFrame, entity: Entity) -> DataFrame:
    def has_changed(field: str) -> Column:
        return (F.min(field) != F.max(field)) | F.count(field).between(
            1, F.count("*") - 1
        )

    value_fields = [
        name for name in entity.fields if name not in (entity.key, AUDIT_TIME)
    ]
    # Most ids are unique, so find the duplicates first, which only needs the key column.
    duplicate_keys_df = (
        clean_df.groupBy(entity.key).count().filter("count > 1").select(entity.key)
    )
    distinct_values_df = (
        lookup_join(clean_df, duplicate_keys_df, entity.key, "left_semi")
        .groupBy(entity.key, *value_fields)
        .agg(
            F.count("*").alias("versions"),
            F.min(AUDIT_TIME).alias("first"),
            F.max(AUDIT_TIME).alias("last"),
        )
    )
    return distinct_values_df.groupBy(
        F.lit(entity.name).alias("dataset"), F.col(entity.key).alias("record_id")
    ).agg(
        F.sum("versions").alias("versions"),
        F.count("*").alias("distinct_contents"),
        F.concat_ws(
            ",", *(F.when(has_changed(field), field) for field in value_fields)
        ).alias("changed_fields"),
        F.min("first").alias("first_audit"),
        F.max("last").alias("last_audit"),
    )


def repeated_key_report(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Report ids with multiple clean versions, which cause fan-out in the fact table, and the fields that differ."""
    model = open_model(spark, source)
    return union_all(
        _find_duplicate_keys(model.clean(entity), entity) for entity in ENTITIES
    )


def _find_orphan_keys(
    model: Model, relation: str, child: Entity, parent: Entity
) -> DataFrame:
    key = parent.key
    parents_df = (
        parent.typed(model.raw(parent))
        .groupBy(key)
        .agg(F.bool_or(is_valid(parent.rules)).alias("is_clean"))
    )
    # Aggregate both sides to one row per key before joining, to avoid fan-out from duplicates and skew from hot keys.
    foreign_keys_df = (
        child.valid(model.raw(child), DELIVERY_COLUMN)
        .filter(F.col(key).isNotNull())
        .groupBy(*child.fields)
        .agg(F.min(DELIVERY_COLUMN).alias(DELIVERY_COLUMN))
        .groupBy(key)
        .agg(
            F.count("*").alias("child_rows"), F.min(DELIVERY_COLUMN).alias("first_lote")
        )
    )
    return (
        foreign_keys_df.join(parents_df, key, "left")
        .filter("is_clean IS NOT TRUE")
        .select(
            F.lit(relation).alias("relation"),
            F.col(key).alias("missing_id"),
            "child_rows",
            F.when(F.col("is_clean").isNull(), "absent")
            .otherwise("dropped")
            .alias("cause"),
            "first_lote",
        )
    )


def orphan_key_report(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Report foreign keys in clean rows whose parent was `dropped` by a rule or is `absent` from the raw data."""
    model = open_model(spark, source)
    return union_all(
        _find_orphan_keys(model, relation, *pair)
        for relation, pair in RELATIONS.items()
    )


def fact_rejected_lines(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return the joined order lines rejected from the fact table, each with its first rejection reason."""
    reason = (
        F.when(F.col("has_order").isNull(), "no_order")
        .when(F.col("customer_key").isNull(), "no_customer")
        .when(F.col("product_key").isNull(), "no_product")
        .when(F.col("date_key").isNull(), "no_date")
        .otherwise("bad_amount")
    )
    rejected_df = FACT.candidates(open_model(spark, source).clean).filter(
        ~is_valid(FACT.rules)
    )
    return rejected_df.select(
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "monto_total",
        reason.alias("reason"),
    )
