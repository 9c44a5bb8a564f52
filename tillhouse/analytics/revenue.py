"""Revenue over time.

Only orders with status `paid` count as revenue; `shipped` orders do not. These reports sum order
totals (the amounts charged), while product reports sum line items. `orders.total_mismatches`
reconciles the two.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.arguments import parse_day
from tillhouse.functions.clock import day_of, month_of
from tillhouse.functions.measures import percentage
from tillhouse.operators.frames import fill_missing_dates

DAILY_REVENUE_SCHEMA = (
    "order_day date, daily_revenue decimal(20,2), total_orders bigint"
)


def filter_paid_orders(orders: DataFrame) -> DataFrame:
    return orders.filter("status = 'paid'")


def aggregate_daily_revenue(orders: DataFrame) -> DataFrame:
    """Return revenue and order count for each day with paid orders, unsorted. Supports streams."""
    return (
        filter_paid_orders(orders)
        .groupBy(day_of("order_date").alias("order_day"))
        .agg(
            F.sum("total_amount").alias("daily_revenue"),
            F.count("*").alias("total_orders"),
        )
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Return revenue and paid order count per day, newest first."""
    return aggregate_daily_revenue(orders).orderBy(F.desc("order_day"))


def daily_revenue_between(
    orders: DataFrame, start: date | str, end: date | str
) -> DataFrame:
    """Return daily revenue from `start` to `end` inclusive, oldest first."""
    in_range = day_of("order_date").between(parse_day(start), parse_day(end))
    return aggregate_daily_revenue(orders.filter(in_range)).orderBy("order_day")


def revenue_trend(orders: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue with a 7-day sum, running total and week-over-week change."""
    week_change = percentage("daily_revenue - week_ago", "week_ago", 24)
    # An unpartitioned window is safe here: there is only one row per calendar day.
    day_window = Window.orderBy("order_day")
    return (
        fill_missing_dates(
            aggregate_daily_revenue(orders).drop("total_orders"), "order_day"
        )
        .withColumns(
            {
                "revenue_7d": F.sum("daily_revenue").over(
                    day_window.rowsBetween(-6, 0)
                ),
                "running_revenue": F.sum("daily_revenue").over(day_window),
                "week_ago": F.lag("daily_revenue", 7).over(day_window),
            }
        )
        .withColumn("week_change_percentage", week_change)
        .drop("week_ago")
    )


def order_status_monthly(orders: DataFrame) -> DataFrame:
    """Return monthly order counts and amounts by status, including those excluded from revenue."""
    status_aggregates = []
    for status in ("pending", "paid", "shipped", "cancelled"):
        status_aggregates += [
            F.expr(f"count_if(status = '{status}') AS {status}_orders"),
            F.expr(
                f"sum(IF(status = '{status}', total_amount, 0.00)) AS {status}_amount"
            ),
        ]
    return (
        orders.groupBy(month_of("order_date").alias("order_month"))
        .agg(F.count("*").alias("total_orders"), *status_aggregates)
        .withColumn(
            "cancelled_percentage", percentage("cancelled_orders", "total_orders", 5)
        )
    )
