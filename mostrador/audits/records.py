"""Record-level audits: parse failures, rejected records and records kept with a warning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.entities import (
    AUDIT_TIME,
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    PRICE_TYPE,
    PRODUCTS,
    Entity,
)
from mostrador.functions.parsing import build_cast_sql
from mostrador.functions.text import sql_string
from mostrador.operators.frames import union_all
from mostrador.operators.quality import Severity, violated_rule_names, is_valid
from mostrador.plans.model import ModelSource, open_model
from mostrador.sources.tables import TableSpec, store
from mostrador.sources.warehouse import Warehouse

# The field checked by each entity's warn rule.
WARNED_FIELDS = {CUSTOMERS: "email", PRODUCTS: "stock_actual", ORDERS: "total_pedido"}

QUARANTINE = TableSpec(
    "quality",
    "cuarentena",
    "Every distinct record that silver rejects, typed and as delivered, with the rules it broke",
    {
        "dataset": "string",
        "record_id": "bigint",
        AUDIT_TIME: "timestamp",
        "broken_rules": "string",
        "copies": "bigint",
        "source_file": "string",
        "typed_record": "string",
        "raw_record": "string",
    },
)


def _profile_typing(raw_df: DataFrame, entity: Entity) -> DataFrame:
    types = {
        name: data_type
        for name, data_type in entity.fields.items()
        if data_type != "string"
    }
    stack_args = ", ".join(
        f"{sql_string(name)}, {name}, string({build_cast_sql(name, dtype)})"
        for name, dtype in types.items()
    )
    value_counts_df = (
        raw_df.selectExpr(f"stack({len(types)}, {stack_args}) AS (field, text, value)")
        .groupBy(
            "field",
            "value",
            F.when(F.col("value").isNull(), F.col("text")).alias("unreadable"),
        )
        .count()
    )

    def profile_field(name: str) -> Column:
        def build_count_sql(condition: str) -> str:
            return (
                f"coalesce(sum(count) FILTER (WHERE {field_filter} AND {condition}), 0)"
            )

        field_filter = f"field = {sql_string(name)}"
        return F.expr(f"""struct({sql_string(name)} AS field,
                       {build_count_sql("value IS NULL AND unreadable IS NULL")} AS missing,
                       {build_count_sql("unreadable IS NOT NULL")} AS unreadable,
                       {build_count_sql("value IS NOT NULL")} AS readable,
                       count(value) FILTER (WHERE {field_filter}) AS distinct_values,
                       min(unreadable) FILTER (WHERE {field_filter}) AS example)""")

    # Use one global aggregation so that an empty table still produces a row for each field.
    profiles_df = value_counts_df.agg(
        F.array(*map(profile_field, types)).alias("fields")
    )
    return profiles_df.select(F.lit(entity.name).alias("dataset"), F.inline("fields"))


def typing_report(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Count the missing, unparseable and parseable raw values of each non-string field.

    `example` is the lexicographically smallest unparseable value, which would fail a strict cast.
    """
    model = open_model(spark, source)
    return union_all(_profile_typing(model.raw(entity), entity) for entity in ENTITIES)


def _find_rejected_records(raw_df: DataFrame, entity: Entity) -> DataFrame:
    def as_json(record: Column) -> Column:
        return F.to_json(record, {"ignoreNullFields": "false"})

    with_raw_copy_df = raw_df.withColumn(
        "copy", F.struct("_source_file", F.struct(*entity.fields).alias("fields"))
    )
    return (
        entity.typed(with_raw_copy_df, "copy")
        .filter(~is_valid(entity.rules))
        .groupBy(*entity.fields)
        .agg(F.count("*").alias("copies"), F.min("copy").alias("first_copy"))
        .select(
            F.lit(entity.name).alias("dataset"),
            F.col(entity.key).alias("record_id"),
            AUDIT_TIME,
            violated_rule_names(entity.rules).alias("broken_rules"),
            "copies",
            F.col("first_copy._source_file").alias("source_file"),
            as_json(F.struct(*entity.fields)).alias("typed_record"),
            as_json(F.col("first_copy.fields")).alias("raw_record"),
        )
    )


def dropped_rows_quarantine(
    spark: SparkSession, source: ModelSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine records that violate a drop or fail rule so they can be corrected at the source.

    The table stores each record's fields as JSON. Only the summary columns are returned.
    """
    model = open_model(spark, source)
    rejected_df = union_all(
        _find_rejected_records(model.raw(entity), entity) for entity in ENTITIES
    )
    return store(rejected_df, QUARANTINE, warehouse).drop("typed_record", "raw_record")


def _find_warning_rows(clean_df: DataFrame, entity: Entity) -> DataFrame:
    (rule,) = (rule for rule in entity.rules if rule.severity == Severity.WARN)
    field = WARNED_FIELDS[entity]
    text, number = (
        (F.col(field), F.lit(None))
        if entity.fields[field] == "string"
        else (F.lit(None), F.col(field))
    )
    return clean_df.filter(rule.broken).select(
        F.lit(entity.name).alias("dataset"),
        F.lit(rule.name).alias("rule"),
        F.col(entity.key).alias("record_id"),
        AUDIT_TIME,
        text.cast("string").alias("bad_text"),
        number.cast(PRICE_TYPE).alias("bad_number"),
    )


def warned_rows(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return clean rows with an invalid email address, stock level or order total, with the offending value."""
    model = open_model(spark, source)
    return union_all(
        _find_warning_rows(model.clean(entity), entity) for entity in WARNED_FIELDS
    )
