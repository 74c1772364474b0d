"""Forecast daily demand per service, for crew planning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    sqrt,
    weekday,
)

from formtide.plans.services import compute_daily_demand
from formtide.workspace import materialize

HALF_LIFE_DAYS = 21
TREND_DAMPING = 0.95


def service_demand_forecast(
    spark: SparkSession, data_dir: str, horizon_days: int = 14
) -> DataFrame:
    """Backtest each service's forecast against actual demand, by default over the last two weeks.

    Demand is modeled as a level with a damped trend, weighted toward recent days, multiplied by a
    weekday factor shared by all services. A square root transform stabilizes the variance of the
    counts and keeps spikes in bot traffic from inflating the trend.
    """
    demand = materialize(compute_daily_demand(spark, data_dir, min_days=horizon_days))
    last_day = demand.agg(F.max("request_day")).scalar()
    features = demand.withColumns(
        {
            "ahead": datediff("request_day", last_day) + horizon_days,
            "weekday": weekday("request_day"),
        }
    )
    history = features.where(col("ahead") <= 0)
    holdout = features.where(col("ahead") > 0)
    factors = _compute_weekday_factors(history)
    trends = _fit_trends(history.join(factors, "weekday"))

    damped_days = (
        TREND_DAMPING * (1 - F.pow(TREND_DAMPING, "ahead")) / (1 - TREND_DAMPING)
    )
    sqrt_forecast = greatest(col("level") + col("slope") * damped_days, lit(0.0))
    return (
        holdout.join(trends, "service", "left")
        .join(factors, "weekday", "left")
        .select(
            "request_day",
            "service",
            col("requests").alias("actual"),
            (sqrt_forecast * sqrt_forecast * coalesce("factor", lit(1.0))).alias(
                "forecast"
            ),
        )
    )


def _compute_weekday_factors(history: DataFrame) -> DataFrame:
    """Compute each weekday's ratio to average daily demand, shrunk toward 1 for sparse data."""
    expected_requests = col("days") * history.agg(avg("requests")).scalar()
    return (
        history.groupBy("weekday")
        .agg(F.sum("requests").alias("requests"), count("*").alias("days"))
        .select(
            "weekday",
            ((col("requests") + 10) / (expected_requests + 10)).alias("factor"),
        )
    )


def _fit_trends(history: DataFrame) -> DataFrame:
    """Fit a weighted linear trend per service, returning its last-day ``level`` and ``slope``."""
    day = col("ahead").cast("double")
    demand = sqrt(col("requests") / col("factor"))
    weight = col("factor") * F.pow(2.0, day / HALF_LIFE_DAYS)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    covariance = weighted_mean(day * demand) - weighted_mean(day) * weighted_mean(
        demand
    )
    variance = weighted_mean(day * day) - weighted_mean(day) * weighted_mean(day)
    # Regularize the slope so that a few days of history cannot produce a steep trend.
    slope = covariance / (variance + HALF_LIFE_DAYS)
    level = weighted_mean(demand) - slope * weighted_mean(day)
    return history.groupBy("service").agg(level.alias("level"), slope.alias("slope"))
