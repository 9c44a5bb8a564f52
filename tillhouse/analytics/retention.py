"""User retention by signup cohort, measured in calendar days. Any event counts as activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.activity import get_active_days
from tillhouse.arguments import require_positive
from tillhouse.functions.clock import day_of
from tillhouse.functions.measures import coalesce_to_zero, percentage


def get_signup_days(users: DataFrame) -> DataFrame:
    return users.select("user_id", day_of("signup_date").alias("signup_day"))


def with_retention_percentage(cohorts: DataFrame) -> DataFrame:
    retention_rate = percentage("returned_users", "total_signups", 5)
    return cohorts.withColumn("retention_percentage", retention_rate)


def retention(users: DataFrame, events: DataFrame, day: int = 7) -> DataFrame:
    """Return the percentage of each daily cohort active exactly `day` days after signup."""
    require_positive(day=day)
    cohorts = (
        get_signup_days(users)
        .withColumn("event_day", F.date_add("signup_day", day))
        .join(
            get_active_days(events).withColumn("active", F.lit(1)),
            ["user_id", "event_day"],
            "left",
        )
        .groupBy("signup_day")
        .agg(
            F.count("*").alias("total_signups"),
            F.count("active").alias("returned_users"),
        )
    )
    return with_retention_percentage(cohorts).orderBy("signup_day")


def retention_curve(users: DataFrame, events: DataFrame, days: int = 30) -> DataFrame:
    """Return retention for weekly signup cohorts at each day offset from 0 through `days`."""
    require_positive(days=days)
    cohort_users = get_signup_days(users).withColumn(
        "signup_week", F.trunc("signup_day", "week")
    )
    retained_counts = (
        get_active_days(events)
        .join(cohort_users, "user_id")
        .withColumn("day_offset", F.datediff("event_day", "signup_day"))
        .filter(f"day_offset BETWEEN 0 AND {days}")
        .groupBy("signup_week", "day_offset")
        .agg(F.count("*").alias("returned_users"))
    )
    cohorts = (
        cohort_users.groupBy("signup_week")
        .agg(F.count("*").alias("total_signups"))
        .withColumn("day_offset", F.expr(f"explode(sequence(0, {days}))"))
        .join(retained_counts, ["signup_week", "day_offset"], "left")
        .withColumns(coalesce_to_zero("returned_users"))
    )
    return with_retention_percentage(cohorts)
