"""Forecasting daily demand per category."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators.joins import lookup_join
from mostrador.operators.scratch import materialize
from mostrador.plans.model import ModelSource, open_model

HORIZON_DAYS = 28
LEVEL_DAYS = 91
# A 52-week lag aligns both the season and the day of the week.
YEAR_DAYS = 364
SEASON_RADIUS_DAYS = 10
SEASONAL_FACTOR_BOUNDS = (0.5, 2.0)


def compute_seasonal_factors(history: np.ndarray) -> list[float]:
    """Return a multiplier on the recent daily average for each horizon day; `history` is daily units, oldest first.

    Each multiplier is the product of a day-of-week factor and a yearly factor. The yearly factor is phased in as the
    history grows from a year to a year and a quarter, since that extra quarter provides its baseline level.
    """
    weeks = history[len(history) % 7 :].reshape(-1, 7)
    weekday_factors = weeks.mean(axis=0) / weeks.mean() if weeks.any() else np.ones(7)
    factors = np.resize(weekday_factors, HORIZON_DAYS)
    year_ago = len(history) - YEAR_DAYS
    if (baseline := history[: max(year_ago, 0)][-LEVEL_DAYS:]).any():
        days = year_ago + np.arange(HORIZON_DAYS)
        smoothed = [
            history[
                max(day - SEASON_RADIUS_DAYS, 0) : day + SEASON_RADIUS_DAYS + 1
            ].mean()
            for day in days
        ]
        factors *= np.clip(
            np.array(smoothed) / baseline.mean(), *SEASONAL_FACTOR_BOUNDS
        ) ** (len(baseline) / LEVEL_DAYS)
    return factors.tolist()


def demand_forecast(
    spark: SparkSession, source: ModelSource, history_days: int | None = None
) -> DataFrame:
    """Backtest daily units per category on a holdout of the last four weeks, returning forecasts and actuals.

    Each category's recent daily level is scaled by day-of-week and yearly factors. The factors are pooled across
    categories, since a single category's daily series is too noisy. They are estimated from the full history, or
    from its last `history_days` days. Yearly seasonality requires more than a year of history.
    """
    sales_df = open_model(spark, source).sales()
    daily_df = materialize(
        sales_df.groupBy("categoria", "fecha").agg(F.sum("cantidad").alias("units"))
    )
    test_start = F.date_sub(daily_df.agg(F.max("fecha")).scalar(), HORIZON_DAYS - 1)
    daily_df = daily_df.withColumn("first_test_day", test_start).withColumn(
        "age", F.datediff("first_test_day", "fecha")
    )
    train_df = daily_df.filter("age > 0")

    units_by_age = dict(train_df.groupBy("age").sum("units").collect())
    history = np.array(
        [
            units_by_age.get(age, 0)
            for age in range(max(units_by_age, default=0), 0, -1)
        ],
        dtype=float,
    )
    factors = compute_seasonal_factors(
        history[-history_days:] if history_days else history
    )

    recent_units = F.sum(
        F.when(F.col("age") <= LEVEL_DAYS, F.col("units")).otherwise(0)
    )
    levels_df = train_df.groupBy("categoria", "first_test_day").agg(
        (recent_units / min(max(len(history), 1), LEVEL_DAYS)).alias("level")
    )
    forecasts_df = levels_df.select(
        "*", F.posexplode(F.lit(factors)).alias("offset", "factor")
    ).select(
        "categoria",
        F.date_add("first_test_day", "offset").alias("fecha"),
        F.expr("level * factor AS forecast_units"),
    )
    actuals_df = daily_df.filter("age <= 0").select("categoria", "fecha", "units")
    return lookup_join(
        forecasts_df, actuals_df, ["categoria", "fecha"], "left", nulls_match=True
    ).selectExpr(
        "categoria", "fecha", "coalesce(units, 0) AS actual_units", "forecast_units"
    )
