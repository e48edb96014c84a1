"""Customer reports.

A walk-in account can hold a large share of all orders. To limit skew, sales are aggregated per customer
by day or month before any window function is applied.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.entities import CUSTOMERS, EMAIL_PATTERN
from mostrador.functions.money import TOTAL_AMOUNT_TYPE, safe_divide, total
from mostrador.operators.graphs import connected_components
from mostrador.operators.joins import lookup_join
from mostrador.operators.ranking import exact_percentiles
from mostrador.operators.scratch import materialize
from mostrador.operators.timeline import with_age_days
from mostrador.plans.model import ModelSource, open_model
from mostrador.plans.sales import aggregate_order_totals

QUINTILES = (20, 40, 60, 80)
MIN_PURCHASE_DAYS = 3
LAPSE_FACTOR = 3


def compute_rfm(sales: DataFrame) -> DataFrame:
    """Compute recency (days before the latest sale overall), order count and spend for each customer with sales."""
    customers = materialize(
        aggregate_order_totals(sales, "customer_key", "fecha")
        .groupBy("customer_key")
        .agg(
            F.max("fecha").alias("last_day"),
            F.count("*").alias("frequency"),
            total("ventas").alias("monetary"),
        )
    )
    customers = with_age_days(customers, "last_day", "recency_days")
    return customers.select("customer_key", "recency_days", "frequency", "monetary")


def customer_rfm(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Score each customer with sales from 1 to 5 on recency, frequency and spend. Ties get the same score.

    A score starts at 1 and increases for each quintile boundary the value exceeds, i.e. for each 20% of
    customers that rank strictly lower. Comparing against twelve boundaries avoids three global sorts.
    """
    customers = compute_rfm(open_model(spark, source).sales())
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    values = customers.select(
        *(
            metric.cast(TOTAL_AMOUNT_TYPE).alias(score)
            for score, metric in metrics.items()
        )
    )
    quintiles = exact_percentiles(
        values.unpivot([], list(metrics), "score", "value"),
        ["score"],
        "value",
        QUINTILES,
    )
    boundaries = {
        row.score: [row[f"p{percent}"] for percent in QUINTILES]
        for row in quintiles.collect()
    }
    return customers.withColumns(
        {
            score: sum(
                (
                    (metric > boundary).cast("int")
                    for boundary in boundaries.get(score, [])
                ),
                F.lit(1),
            )
            for score, metric in metrics.items()
        }
    )


def cohort_retention(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Compute monthly retention for customer cohorts, defined by the month of first purchase."""

    def months_since_cohort(month: Column | str) -> Column:
        return F.months_between(month, "cohort").cast("int")

    activity = materialize(
        open_model(spark, source)
        .sales()
        .groupBy("customer_key", F.trunc("fecha", "month").alias("month"))
        .agg(total("monto_total").alias("ventas"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_key")))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active"), total("ventas").alias("ventas"))
    )
    cohort_spine = (
        activity.filter("month = cohort")
        .selectExpr("cohort", "active AS cohort_size")
        .withColumn("last_month", activity.agg(F.max("month")).scalar())
        .withColumn(
            "month_offset",
            F.explode(F.sequence(F.lit(0), months_since_cohort("last_month"))),
        )
    )
    activity_by_offset = activity.withColumn(
        "month_offset", months_since_cohort("month")
    )
    active_count = F.coalesce("active", F.lit(0))
    return cohort_spine.join(
        activity_by_offset, ["cohort", "month_offset"], "left"
    ).select(
        "cohort",
        "month_offset",
        "cohort_size",
        active_count.alias("active"),
        safe_divide(active_count, "cohort_size").alias("retention"),
        F.coalesce("ventas", F.lit(0)).cast(TOTAL_AMOUNT_TYPE).alias("ventas"),
    )


def lapsed_customers(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return customers who never purchased or have been inactive for over three times their median purchase gap."""
    model = open_model(spark, source)
    gap_days = F.datediff(
        "fecha",
        F.lag("fecha").over(Window.partitionBy("customer_key").orderBy("fecha")),
    )
    purchase_stats = materialize(
        model.purchase_days()
        .withColumn("gap", gap_days)
        .groupBy("customer_key")
        .agg(
            F.count("*").alias("days"),
            F.median("gap").alias("median_gap"),
            F.max("fecha").alias("last_day"),
        )
    )
    has_lapsed = (F.col("days") >= MIN_PURCHASE_DAYS) & (
        F.col("silent_days") > LAPSE_FACTOR * F.col("median_gap")
    )
    return (
        model.current(CUSTOMERS)
        .withColumnRenamed("customer_id", "customer_key")
        .join(
            with_age_days(purchase_stats, "last_day", "silent_days"),
            "customer_key",
            "left",
        )
        .select(
            "customer_key",
            "segmento",
            F.when(F.col("days").isNull(), "never_bought")
            .when(has_lapsed, "lapsed")
            .alias("state"),
            F.coalesce("days", F.lit(0)).alias("purchase_days"),
            "median_gap",
            "silent_days",
        )
        .filter("state IS NOT NULL")
    )


def customer_identity_clusters(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Cluster accounts that have ever shared an email address, directly or transitively.

    Each cluster is identified by its lowest customer id. An account gets an edge only to the lowest id with
    the same address, so the edge count is linear rather than quadratic in the accounts sharing that address.
    """
    # Lowercase ASCII only: Unicode lowercasing maps some non-ASCII letters to ASCII, making invalid addresses valid.
    normalized_email = F.translate(
        F.trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    accounts = materialize(
        open_model(spark, source)
        .valid(CUSTOMERS)
        .select(
            "customer_id",
            F.when(normalized_email.rlike(EMAIL_PATTERN), normalized_email).alias(
                "address"
            ),
        )
        .distinct()
    )
    min_id_by_email = accounts.groupBy("address").agg(F.min("customer_id").alias("dst"))
    edges = lookup_join(accounts, min_id_by_email, "address").selectExpr(
        "customer_id AS src", "dst"
    )
    components = connected_components(edges).selectExpr(
        "node AS customer_id", "component"
    )
    component_sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    return (
        accounts.select("customer_id")
        .distinct()
        .join(
            lookup_join(components, component_sizes, "component"), "customer_id", "left"
        )
        .select(
            "customer_id",
            F.coalesce("component", "customer_id").alias("identity_id"),
            F.coalesce("size", F.lit(1)).alias("accounts"),
        )
    )
