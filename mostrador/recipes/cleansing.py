"""Recipes for type casting, deduplication and data quality rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.entities import (
    CUSTOMERS,
    EMAIL_PATTERN,
    LINES,
    ORDER_STATUSES,
    ORDERS,
    PRODUCTS,
    Entity,
)
from mostrador.functions.parsing import build_cast_sql
from mostrador.functions.predicates import (
    matches,
    is_non_negative,
    is_one_of,
    positive,
    present,
)
from mostrador.operators.frames import create_local_df
from mostrador.operators.quality import (
    Rule,
    RuleViolationError,
    Severity,
    violates_rules,
    count_violations,
    enforce_rules,
    apply_expectations,
    naming_violations,
)
from mostrador.operators.scratch import materialize
from mostrador.plans.model import ModelSource, open_model


def _typed(spark: SparkSession, source: ModelSource, entity: Entity) -> DataFrame:
    return entity.typed(open_model(spark, source).raw(entity))


def _summarize_casts(
    spark: SparkSession, source: ModelSource, entity: Entity, field: str
) -> DataFrame:
    """Return each distinct raw `text` of a field with its row count (`copies`) and its parsed `value`."""
    value_counts = (
        open_model(spark, source)
        .raw(entity)
        .groupBy(F.col(field).alias("text"))
        .agg(F.count("*").alias("copies"))
    )
    return value_counts.withColumn(
        "value", F.expr(build_cast_sql("text", entity.fields[field]))
    )


def cast_int(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Show how each distinct raw order line quantity is cast to an integer."""
    return _summarize_casts(spark, source, LINES, "cantidad")


def cast_decimal(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Show how each distinct raw order line price is cast to a decimal."""
    return _summarize_casts(spark, source, LINES, "precio_unitario")


def cast_date(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Show how each distinct raw order date is cast to a date."""
    return _summarize_casts(spark, source, ORDERS, "fecha_pedido")


def cast_timestamp(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Show how each distinct raw order audit time is cast to a timestamp."""
    return _summarize_casts(spark, source, ORDERS, "audit_timestamp")


def typed_projection(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Cast the raw product rows to their schema and drop the lineage columns."""
    return _typed(spark, source, PRODUCTS)


def distinct_rows(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Remove exact duplicates from the typed orders, without applying any quality rules."""
    return _typed(spark, source, ORDERS).distinct()


def predicate_not_null(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Count raw order lines by whether their id is non-null and whether both foreign keys are non-null."""
    checks = {
        "has_id": present("order_item_id"),
        "has_keys": present("order_id", "product_id"),
    }
    grouped_lines = _typed(spark, source, LINES).groupBy(
        *(F.expr(check).alias(name) for name, check in checks.items())
    )
    return grouped_lines.agg(F.count("*").alias("raw_rows"))


def predicate_in_list(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Count raw orders by status and flag whether each status is allowed."""
    status_counts = (
        _typed(spark, source, ORDERS)
        .groupBy("estado_pedido")
        .agg(F.count("*").alias("raw_rows"))
    )
    return status_counts.withColumn(
        "is_allowed", F.expr(is_one_of("estado_pedido", ORDER_STATUSES))
    )


def predicate_compare(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Count raw products by whether their price is positive and whether their stock is non-negative."""
    checks = {
        "has_price": positive("precio_unitario"),
        "has_stock": is_non_negative("stock_actual"),
    }
    grouped_products = _typed(spark, source, PRODUCTS).groupBy(
        *(F.expr(check).alias(name) for name, check in checks.items())
    )
    return grouped_products.agg(F.count("*").alias("raw_rows"))


def predicate_regex(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Flag whether each distinct customer email address is well formed."""
    emails = _typed(spark, source, CUSTOMERS).select("email").distinct()
    return emails.withColumn("is_well_formed", F.expr(matches("email", EMAIL_PATTERN)))


def _with_rule_counts(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Apply `rules` and add `rows_checked` and `failed_<rule>` counts, computed over all of `df`, to the retained rows."""
    valid_df, counts = apply_expectations(df, rules)
    failure_counts = {
        f"failed_{result['rule']}": result["failed"] for result in counts["rules"]
    }
    metrics = {"rows_checked": counts["rows_checked"], **failure_counts}
    return valid_df.withColumns(
        {name: F.lit(count).cast("bigint") for name, count in metrics.items()}
    )


def expect_warn(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Apply only the warn rules to the distinct products, flagging and counting violations without dropping rows."""
    rules = [rule for rule in PRODUCTS.rules if rule.severity == Severity.WARN]
    products = _typed(spark, source, PRODUCTS).distinct()
    return _with_rule_counts(
        products.withColumn("is_warned", violates_rules(rules, Severity.WARN)), rules
    )


def expect_drop(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return the typed customers that pass the drop rules, including duplicates, with a failure count per rule."""
    rules = [rule for rule in CUSTOMERS.rules if rule.severity == Severity.DROP]
    return _with_rule_counts(_typed(spark, source, CUSTOMERS), rules)


def expect_fail(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Write the order lines with their rules enforced, and report the rule that aborted the write or the row count."""
    try:
        with naming_violations():
            result_row = (
                None,
                materialize(
                    enforce_rules(_typed(spark, source, LINES), LINES.rules)
                ).count(),
            )
    except RuleViolationError as violation:
        result_row = violation.rule, 0
    return create_local_df(
        spark, [result_row], "failed_rule string, rows_written bigint"
    )


def expectation_metrics(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Count passed and failed rows per rule on the distinct order lines, without writing anything."""
    return count_violations(_typed(spark, source, LINES).distinct(), LINES.rules)
