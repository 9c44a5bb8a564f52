"""User churn prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.revenue import filter_paid_orders
from tillhouse.arguments import parse_day, require_positive
from tillhouse.functions.clock import day_of
from tillhouse.models.logistic import fit_logistic_regression
from tillhouse.sources.scratch import checkpoint

_TENURE = "greatest(days_since_first, datediff(as_of, CAST(signup_date AS date)))"
_FEATURES = (
    "ln(days_since_last)",
    "sqrt(days_since_last)",
    f"ln({_TENURE})",
    "ln(active_days)",
    "log1p(active_days_30)",
    "log1p(active_days_90)",
    "ln(event_count)",
    "log1p(days_since_last * active_days / days_since_first)",
    "log1p(coalesce(paid_orders, 0))",
)


def predict_churn(
    users: DataFrame,
    events: DataFrame,
    orders: DataFrame,
    cutoff: date | str,
    days: int = 30,
) -> DataFrame:
    """Predict the probability of no events in the next `days` for each user active before `cutoff`.

    The model is trained on snapshots from one and two periods earlier, whose labels are known by
    the cutoff. `churned` is the actual outcome and the only column that uses later data.
    """
    require_positive(days=days)
    cutoff = parse_day(cutoff)
    as_of = F.explode(
        F.lit([cutoff - timedelta(days=days * periods) for periods in range(3)])
    )
    activity = (
        events.groupBy("user_id", day_of("event_timestamp").alias("day"))
        .count()
        .withColumn("as_of", as_of)
        .withColumn("age", F.datediff("as_of", "day"))
        .groupBy("user_id", "as_of")
        .agg(
            F.expr("min(age) FILTER (WHERE age > 0) AS days_since_last"),
            F.expr("max(age) AS days_since_first"),
            F.expr("count_if(age > 0) AS active_days"),
            F.expr("count_if(age BETWEEN 1 AND 30) AS active_days_30"),
            F.expr("count_if(age BETWEEN 1 AND 90) AS active_days_90"),
            F.expr("sum(count) FILTER (WHERE age > 0) AS event_count"),
            F.expr(f"count_if(age BETWEEN {1 - days} AND 0) = 0 AS churned"),
        )
        .filter("active_days > 0")
    )
    order_counts = (
        filter_paid_orders(orders)
        .withColumn("as_of", as_of)
        .filter(day_of("order_date") < F.col("as_of"))
        .groupBy("user_id", "as_of")
        .agg(F.count("*").alias("paid_orders"))
    )
    snapshots = checkpoint(
        activity.join(order_counts, ["user_id", "as_of"], "left").join(
            users.select("user_id", "signup_date"), "user_id"
        )
    )
    probability = fit_logistic_regression(
        snapshots.filter(F.col("as_of") < cutoff), _FEATURES, "churned"
    )
    return snapshots.filter(F.col("as_of") == cutoff).select(
        "user_id", probability.alias("churn_probability"), "churned"
    )
