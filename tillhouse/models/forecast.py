"""Daily revenue forecasting, backtested against actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.arguments import require_positive
from tillhouse.functions.clock import day_of
from tillhouse.operators.frames import fill_missing_dates

# Decay half-lives in days. Weekly seasonality changes more slowly than the level.
_SEASONALITY_HALF_LIFE = 180
_LEVEL_HALF_LIFE = 21


def forecast_revenue(orders: DataFrame, days: int = 28) -> DataFrame:
    """Forecast revenue for the last `days` days of the data from the preceding history.

    Each forecast is the weekday's baseline revenue, scaled by the ratio of recent revenue to the
    baseline. Both use exponentially weighted means. Days without revenue count as 0, and outliers
    are capped at twice the 90th percentile of positive daily revenue.
    """
    require_positive(days=days)
    daily = orders.groupBy(day_of("order_date").alias("order_day")).agg(
        F.expr("sum(IF(status = 'paid', total_amount, 0)) AS revenue")
    )
    # Every window here holds at most one row per calendar day.
    time_series = (
        daily.withColumn("first_day", F.expr(f"max(order_day) OVER () - {days - 1}"))
        .selectExpr(
            "stack(2, order_day, revenue, first_day, NULL) AS (order_day, revenue)"
        )
        .groupBy("order_day")
        .agg(F.expr("coalesce(sum(revenue), 0) AS revenue"))
        .transform(fill_missing_dates, "order_day")
    )
    p90_revenue = "percentile(IF(age >= 0 AND revenue > 0, revenue, NULL), 0.9) OVER ()"
    weekday_mean = _decay_weighted_ratio(
        "ordinary", "1", _SEASONALITY_HALF_LIFE, "PARTITION BY weekday(order_day)"
    )
    overall_mean = _decay_weighted_ratio("ordinary", "1", _SEASONALITY_HALF_LIFE)
    return (
        time_series.withColumn(
            "age", F.expr(f"datediff(max(order_day) OVER (), order_day) - {days}")
        )
        .withColumn("ordinary", F.expr(f"least(revenue, 2 * {p90_revenue})"))
        .withColumn("usual", F.expr(f"coalesce({weekday_mean}, {overall_mean})"))
        .withColumn(
            "level",
            F.expr(_decay_weighted_ratio("ordinary", "usual", _LEVEL_HALF_LIFE)),
        )
        .filter("age < 0")
        .selectExpr(
            "order_day",
            "greatest(usual * level, 0) AS forecast_revenue",
            "CAST(revenue AS decimal(20,2)) AS actual_revenue",
        )
    )


def _decay_weighted_ratio(
    numerator: str, denominator: str, half_life: int, window: str = ""
) -> str:
    """Build SQL for the ratio of two exponentially weighted sums over the training period."""
    weight = f"IF(age >= 0, pow(0.5, age / {half_life}), 0)"
    return (
        f"try_divide(sum({weight} * {numerator}) OVER ({window}), "
        f"sum({weight} * {denominator}) OVER ({window}))"
    )
