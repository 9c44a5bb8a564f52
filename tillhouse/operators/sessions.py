"""Sessionization of user events by inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import time_bucket
from tillhouse.functions.measures import STAGE_COUNT_COLUMNS, stage_counts, sum_columns

SESSION_GAP = timedelta(minutes=30)


def build_session_fragments(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate events into one row per user and fixed time bucket of length `gap`.

    A user's events in the same bucket always belong to the same session. This limits each user to
    one row per bucket, regardless of how many events they produce.
    """
    return (
        events.groupBy("user_id", time_bucket("event_timestamp", gap).alias("slot"))
        .agg(
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("session_end"),
            F.count("*").alias("event_count"),
            *stage_counts(),
        )
        .drop("slot")
    )


def merge_session_fragments(
    fragments: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each user's fragments or sessions that overlap or are at most `gap` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    max_prior_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("session_start") <= max_prior_end + F.lit(gap)
    return (
        fragments.withColumn("opens", F.when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sum_columns("event_count", *STAGE_COUNT_COLUMNS),
        )
    )
