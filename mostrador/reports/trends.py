"""Sales trend reports. All windows run over daily or monthly aggregates, so their size is bounded by the date range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.entities import CHANNELS
from mostrador.functions.dates import date_names
from mostrador.functions.money import TOTAL_AMOUNT_TYPE, safe_divide, total
from mostrador.operators.dimensions import get_date_bounds, explode_date_range
from mostrador.operators.joins import lookup_join
from mostrador.operators.scratch import materialize
from mostrador.plans.model import ModelSource, open_model
from mostrador.plans.sales import aggregate_order_totals

BASELINE_WEEKS = 8
ANOMALY_Z_THRESHOLD = 3


def daily_sales_calendar(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return orders and sales for every calendar day, with trailing 7-day and year-to-date sales."""
    model = open_model(spark, source)
    daily_sales = (
        aggregate_order_totals(model.sales(), "fecha")
        .groupBy("fecha")
        .agg(F.count("*").alias("orders"), total("ventas").alias("sold"))
    )
    date_window = Window.orderBy("fecha")
    sales_windows = {
        "ventas": date_window.rowsBetween(0, 0),
        "ventas_7d": date_window.rowsBetween(-6, 0),
        "ventas_ytd": date_window.partitionBy("anio"),
    }
    return (
        model.calendar()
        .join(daily_sales, "fecha", "left")
        .select(
            "fecha",
            "es_fin_de_semana",
            F.coalesce("orders", F.lit(0)).alias("pedidos"),
            *(
                F.coalesce(F.sum("sold").over(window), F.lit(0))
                .cast(TOTAL_AMOUNT_TYPE)
                .alias(name)
                for name, window in sales_windows.items()
            ),
        )
    )


def monthly_sales_growth(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return sales and average order value per channel and month, with month-over-month and year-over-year growth."""

    def growth_rate(lag_months: int) -> Column:
        month_window = Window.partitionBy("canal_venta").orderBy(
            F.col("anio") * 12 + F.col("mes")
        )
        prior_sales = F.max("ventas").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return safe_divide(F.col("ventas") - prior_sales, prior_sales)

    group_cols = ["canal_venta", "anio", "mes"]
    return (
        aggregate_order_totals(open_model(spark, source).sales(), *group_cols)
        .groupBy(*group_cols)
        .agg(
            total("ventas").alias("ventas"),
            safe_divide(F.sum("ventas"), F.count("*")).alias("ticket_promedio"),
        )
        .withColumns({"growth_month": growth_rate(1), "growth_year": growth_rate(12)})
    )


def weekday_channel_profile(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return average daily sales per weekday, pivoted by channel. Days without sales count as zero."""
    model = open_model(spark, source)
    channel_cols = [*CHANNELS, "otros"]
    channel = F.when(
        F.col("canal_venta").isin(*CHANNELS), F.col("canal_venta")
    ).otherwise("otros")
    weekday_sales = (
        model.sales()
        .groupBy("fecha", channel.alias("channel"))
        .agg(total("monto_total").alias("ventas"))
        .groupBy(date_names("fecha")["nombre_dia"].alias("nombre_dia"))
        .pivot("channel", channel_cols)
        .sum("ventas")
    )
    weekday_counts = (
        model.calendar()
        .groupBy("nombre_dia", "es_fin_de_semana")
        .agg(F.count("*").alias("day_count"))
    )
    averages = {
        name: F.coalesce(safe_divide(name, "day_count"), F.lit(0.0))
        for name in channel_cols
    }
    return weekday_counts.join(weekday_sales, "nombre_dia", "left").withColumns(
        averages
    )


def sales_anomalies(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Return days when a category's sales have an absolute z-score above 3 against that weekday's prior eight weeks."""
    model = open_model(spark, source)
    daily_sales = materialize(
        model.sales()
        .groupBy("categoria", "fecha")
        .agg(total("monto_total").alias("ventas"))
    )
    bounds = get_date_bounds(model.calendar(), "fecha").select(
        F.struct("first_day", "last_day")
    )
    categories = (
        daily_sales.select("categoria").distinct().withColumn("bounds", bounds.scalar())
    )
    date_spine = explode_date_range(categories.select("categoria", "bounds.*"))
    series = lookup_join(
        date_spine, daily_sales, ["categoria", "fecha"], "left", nulls_match=True
    )
    series = series.withColumn(
        "ventas", F.coalesce("ventas", F.lit(0)).cast(TOTAL_AMOUNT_TYPE)
    )

    window = (
        Window.partitionBy("categoria", F.weekday("fecha"))
        .orderBy("fecha")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    value = F.col("ventas").cast("double")
    has_variance = F.min("ventas").over(window) < F.max("ventas").over(window)
    has_baseline = (F.count("*").over(window) == BASELINE_WEEKS) & has_variance
    return (
        series.withColumn("expected", F.avg(value).over(window))
        .withColumn(
            "z",
            F.when(
                has_baseline,
                safe_divide(
                    value - F.col("expected"), F.stddev_samp(value).over(window)
                ),
            ),
        )
        .filter(F.abs("z") > ANOMALY_Z_THRESHOLD)
    )
