"""Activity metrics: sessions, active users and late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import day_of
from tillhouse.operators.frames import fill_missing_dates
from tillhouse.operators.sessions import (
    merge_session_fragments,
    build_session_fragments,
)

# Rolling window length, in days, for each active-user metric.
_ACTIVE_WINDOW_DAYS = {"weekly_users": 7, "monthly_users": 30}


def get_active_days(events: DataFrame) -> DataFrame:
    """Deduplicate events to one row per `user_id` and `event_day`."""
    return events.select(
        "user_id", day_of("event_timestamp").alias("event_day")
    ).distinct()


def active_users(events: DataFrame) -> DataFrame:
    """Return exact daily, weekly, monthly and new user counts per day, from first to last event.

    Each active day adds +1 to a rolling metric, then -1 when it leaves the window or the user is
    next active, whichever comes first. The cumulative sum of these deltas is the distinct count,
    which avoids exploding each row into its thirty windows.
    """
    user_window = Window.partitionBy("user_id").orderBy("event_day")
    gap_days = F.datediff(F.lead("event_day").over(user_window), "event_day")
    interval_counts = (
        get_active_days(events)
        .select(
            "event_day",
            F.least(gap_days, F.lit(max(_ACTIVE_WINDOW_DAYS.values()))).alias("pause"),
            F.lag("event_day").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("event_day", "pause")
        .agg(F.count("*").alias("users"), F.count_if("is_new").alias("newcomers"))
    )
    deltas = ["'daily_users', event_day, users", "'new_users', event_day, newcomers"]
    for name, days in _ACTIVE_WINDOW_DAYS.items():
        deltas.append(f"'{name}', event_day, users")
        deltas.append(f"'{name}', event_day + least(pause, {days}), -users")
    metric_names = ["daily_users", *_ACTIVE_WINDOW_DAYS, "new_users"]
    daily_deltas = (
        interval_counts.selectExpr(
            f"stack({len(deltas)}, {', '.join(deltas)}) AS (name, event_day, change)"
        )
        .groupBy("event_day")
        .agg(
            *(
                F.expr(f"sum(IF(name = '{name}', change, 0)) AS {name}")
                for name in metric_names
            )
        )
    )
    # Unpartitioned windows are safe here because there is only one row per calendar day.
    return (
        fill_missing_dates(daily_deltas, "event_day")
        .withColumns(
            {
                name: F.sum(name).over(Window.orderBy("event_day"))
                for name in _ACTIVE_WINDOW_DAYS
            }
        )
        .withColumn(
            "last_day", F.expr("max(IF(daily_users > 0, event_day, NULL)) OVER ()")
        )
        .filter("event_day <= last_day")
        .drop("last_day")
    )


def user_sessions(events: DataFrame) -> DataFrame:
    """Return user sessions with funnel counts. Over 30 minutes of inactivity ends a session."""
    return merge_session_fragments(build_session_fragments(events))


def late_events(events: DataFrame) -> DataFrame:
    """Summarise ingestion delay per event day, showing how long its metrics kept changing."""
    delay = "(created_at - event_timestamp) DIV INTERVAL '0.000001' SECOND"
    return (
        events.select(
            day_of("event_timestamp").alias("event_day"), F.expr(delay).alias("delay")
        )
        .groupBy("event_day")
        .agg(
            F.expr("count(*) AS event_count"),
            F.expr("count_if(delay IS NULL) AS unknown_count"),
            F.expr("count_if(delay < 0) AS early_count"),
            F.expr("count_if(delay > 3600 * 1000000L) AS over_hour_count"),
            F.expr("count_if(delay > 86400 * 1000000L) AS over_day_count"),
            F.expr(
                "(max(delay) - pmod(max(delay), 1000000)) DIV 1000000 AS max_delay_seconds"
            ),
        )
    )
