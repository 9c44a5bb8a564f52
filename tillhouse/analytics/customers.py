"""Customer analytics: lifetime value, RFM scores, cohorts and duplicate accounts."""

from __future__ import annotations

from decimal import Decimal
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.revenue import filter_paid_orders
from tillhouse.functions.clock import day_of, month_of
from tillhouse.functions.measures import coalesce_to_zero, ratio, sum_columns
from tillhouse.operators.ordering import with_running_aggregates, sum_before
from tillhouse.operators.skew import aggregate_with_salts, join_group_aggregates
from tillhouse.sources.scratch import checkpoint_with_metrics

# Ranking expression for each RFM score; a higher value is better.
_RFM_SCORE_METRICS = {
    "recency_score": "-recency_days",
    "frequency_score": "paid_orders",
    "monetary_score": "total_spent",
}


def customer_value(users: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return each user's paid orders, spend, days to first and second order, and last activity."""
    # Pre-aggregate to one row per user and day to bound window partitions, even for shared accounts.
    daily_orders = (
        filter_paid_orders(orders)
        .groupBy("user_id", day_of("order_date").alias("day"))
        .agg(
            F.count("*").alias("paid_orders"),
            F.sum("total_amount").alias("spent"),
            F.max("order_date").alias("last_order_date"),
        )
        .withColumn(
            "next_day", F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
        )
    )
    order_stats = daily_orders.groupBy("user_id").agg(
        *sum_columns("paid_orders"),
        F.expr("CAST(sum(spent) AS decimal(20,2)) AS total_spent"),
        F.expr("min(day) AS first_day"),
        F.expr("min(IF(paid_orders > 1, day, next_day)) AS second_day"),
        F.expr("max(last_order_date) AS last_order_date"),
    )
    event_stats = events.groupBy("user_id").agg(
        F.count("*").alias("event_count"),
        F.max("event_timestamp").alias("last_event_time"),
    )
    return (
        users.join(order_stats, "user_id", "left")
        .join(event_stats, "user_id", "left")
        .withColumns(coalesce_to_zero("paid_orders", "total_spent", "event_count"))
        .selectExpr(
            "user_id",
            "paid_orders",
            "total_spent",
            "datediff(first_day, CAST(signup_date AS date)) AS days_to_first_order",
            "datediff(second_day, first_day) AS days_to_second_order",
            "last_order_date",
            "event_count",
            "last_event_time",
        )
    )


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value for each user with a paid order.

    Recency is measured in calendar days before the latest order of any status.
    """
    reference_date = orders.select(F.max(day_of("order_date"))).scalar()
    return (
        filter_paid_orders(orders)
        .groupBy("user_id")
        .agg(
            F.max(day_of("order_date")).alias("last_day"),
            F.count("*").alias("paid_orders"),
            F.sum("total_amount").alias("total_spent"),
        )
        .select(
            "user_id",
            F.datediff(reference_date, "last_day").alias("recency_days"),
            "paid_orders",
            "total_spent",
        )
    )


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each buyer by exact quintile (1 to 5) on recency, frequency and monetary value.

    A score increases by one for each fifth of buyers ranked strictly lower, so ties get the same
    score. Only distinct values are ranked, and buyers are then compared against the resulting
    score thresholds.
    """
    rfm_metrics, stats = checkpoint_with_metrics(
        compute_rfm_metrics(orders), buyers=F.count("*")
    )
    thresholds = _compute_score_thresholds(rfm_metrics, stats["buyers"])

    def build_score_column(name: str) -> Column:
        candidates = (
            F.expr(f"IF({_RFM_SCORE_METRICS[name]} >= {threshold}, {level}, 1)")
            for level, threshold in thresholds[name]
        )
        return F.array_max(F.array(F.lit(1), *candidates))

    return rfm_metrics.withColumns(
        {name: build_score_column(name) for name in _RFM_SCORE_METRICS}
    )


def _compute_score_thresholds(
    rfm_metrics: DataFrame, buyer_count: int
) -> dict[str, list[tuple[int, Decimal]]]:
    """Return up to five (level, minimum value) pairs for each RFM score."""
    stack_args = ", ".join(
        f"'{name}', CAST({expr} AS decimal(22,2))"
        for name, expr in _RFM_SCORE_METRICS.items()
    )
    values = rfm_metrics.selectExpr(
        f"stack({len(_RFM_SCORE_METRICS)}, {stack_args}) AS (name, value)"
    )
    ranked = with_running_aggregates(
        values.groupBy("name", "value").count(),
        ["name"],
        ["value"],
        {"worse": sum_before("count")},
    )
    levels = ranked.groupBy(
        "name", F.expr(f"1 + 5 * worse DIV {max(buyer_count, 1)}")
    ).min("value")
    thresholds = {name: [] for name in _RFM_SCORE_METRICS}
    for name, level, threshold in levels.collect():
        thresholds[name].append((level, threshold))
    return thresholds


def cohort_revenue(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return revenue and cumulative revenue per user by signup month and months since signup."""
    user_cohorts = users.select(
        "user_id", month_of("signup_date").alias("signup_month")
    )
    cohort_sizes = user_cohorts.groupBy("signup_month").agg(
        F.count("*").alias("cohort_size")
    )
    months_since_signup = (
        "12 * (year(month) - year(signup_month)) + month(month) - month(signup_month)"
    )
    cohort_window = Window.partitionBy("signup_month").orderBy("month_offset")
    return (
        filter_paid_orders(orders)
        .groupBy("user_id", month_of("order_date").alias("month"))
        .agg(F.sum("total_amount").alias("spent"))
        .join(user_cohorts, "user_id")
        .withColumn("month_offset", F.expr(months_since_signup))
        .filter("month_offset >= 0")
        .groupBy("signup_month", "month_offset")
        .agg(
            F.count("*").alias("buyer_count"),
            F.sum("spent").cast("decimal(20,2)").alias("revenue"),
        )
        .join(cohort_sizes, "signup_month")
        .withColumn("running", F.sum("revenue").over(cohort_window))
        .select(
            "signup_month",
            "month_offset",
            "cohort_size",
            "buyer_count",
            "revenue",
            ratio("running", "cohort_size").alias("running_revenue_per_user"),
        )
    )


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """Return users who share a normalised email, with the id of the earliest account in each group.

    Emails are normalised by trimming spaces and lowercasing ASCII letters.
    """
    email_key = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)
    accounts = users.select("user_id", "signup_date", email_key.alias("email_key"))
    aggregates = [
        F.expr("min(struct(signup_date, user_id)).user_id AS first_user_id"),
        F.expr("count(*) AS account_count"),
    ]
    duplicate_emails = aggregate_with_salts(
        accounts, ["email_key"], aggregates, "user_id"
    ).filter("account_count > 1")
    return join_group_aggregates(
        accounts, duplicate_emails, ["email_key"], "user_id"
    ).select("user_id", "email_key", "first_user_id", "account_count")
