"""Streaming jobs for the hourly funnel, retention and event deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.analytics.activity import get_active_days
from tillhouse.analytics.retention import get_signup_days, with_retention_percentage
from tillhouse.arguments import require_positive
from tillhouse.functions.clock import hour_of
from tillhouse.functions.measures import stage_counts, stage_rates
from tillhouse.operators.pruning import prune_to_batch_keys
from tillhouse.schema import EVENT_DEDUP_KEYS
from tillhouse.session import override_settings
from tillhouse.sources.scratch import checkpoint
from tillhouse.sources.warehouse import Transaction
from tillhouse.streaming.sink import Sink

HOURLY_FUNNEL = "live_hourly_funnel"
DISTINCT_EVENTS = "live_distinct_events"
RETENTION = "live_retention"
_RETURNED_USERS = "live_returned_users"

_FUNNEL_SCHEMA = (
    "event_hour timestamp_ntz, page_views bigint, add_to_carts bigint, purchases bigint, "
    "cart_rate decimal(20,2), purchase_rate decimal(20,2)"
)
_DISTINCT_SCHEMA = (
    "user_id bigint, event_type string, product_id bigint, event_timestamp timestamp_ntz, "
    "event_id bigint"
)
_RETENTION_SCHEMA = (
    "signup_day date, total_signups bigint, returned_users bigint, "
    "retention_percentage decimal(5,2)"
)
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_hourly_funnel_stream(events: DataFrame, sink: Sink) -> StreamingQuery:
    """Start a stream that updates `live_hourly_funnel`. Its state is one row per hour."""
    hourly = events.groupBy(hour_of("event_timestamp").alias("event_hour")).agg(
        *stage_counts()
    )
    sink.warehouse.ensure_tables({HOURLY_FUNNEL: _FUNNEL_SCHEMA})
    return sink.start_by_period(
        HOURLY_FUNNEL, hourly.withColumns(stage_rates()), "event_hour"
    )


def start_event_dedup_stream(events: DataFrame, sink: Sink) -> StreamingQuery:
    """Deduplicate events into `live_distinct_events`, even when retries have different IDs.

    `dropDuplicates` would send all duplicates of an event to one task, while an aggregation
    combines them before the shuffle. It re-emits a group whenever a duplicate arrives, so a group
    is written only if all its rows come from one micro-batch, identified by the batch timestamp.
    The state has one row per distinct event, so it is stored on disk in RocksDB, not in memory.
    """

    def write_batch(updated_groups: DataFrame, change: Transaction) -> None:
        change.append(
            DISTINCT_EVENTS, updated_groups.filter("first_batch = last_batch")
        )

    groups = (
        events.withColumn("batch_time", F.current_timestamp())
        .groupBy(*EVENT_DEDUP_KEYS)
        .agg(
            F.min("event_id").alias("event_id"),
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("last_batch"),
        )
    )
    sink.warehouse.ensure_tables({DISTINCT_EVENTS: _DISTINCT_SCHEMA})
    with override_settings(events.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return sink.start(DISTINCT_EVENTS, groups, write_batch, "update")


def start_retention_stream(
    users: DataFrame, events: DataFrame, sink: Sink, day: int = 7
) -> StreamingQuery:
    """Start a stream that updates `live_retention` for a static `users` table.

    Users who return exactly `day` days after signup are recorded, so each is counted only once.
    """
    require_positive(day=day)
    target_days = get_signup_days(users).withColumn(
        "event_day", F.date_add("signup_day", day)
    )

    def write_batch(batch: DataFrame, change: Transaction) -> None:
        retained = target_days.join(
            get_active_days(batch), ["user_id", "event_day"], "left_semi"
        )
        already_counted = prune_to_batch_keys(
            change.read(_RETURNED_USERS), retained, ["user_id"]
        )
        newly_retained = checkpoint(
            retained.join(already_counted, "user_id", "left_anti")
        )
        updated_cohorts = (
            change.read(RETENTION)
            .join(newly_retained.groupBy("signup_day").count(), "signup_day")
            .withColumn("returned_users", F.expr("returned_users + count"))
        )
        change.append(_RETURNED_USERS, newly_retained)
        change.upsert(
            RETENTION, with_retention_percentage(updated_cohorts), ["signup_day"]
        )

    with sink.warehouse.change() as change:
        if not change.has(RETENTION):
            cohorts = target_days.groupBy("signup_day").agg(
                F.count("*").alias("total_signups"), F.lit(0).alias("returned_users")
            )
            change.create(_RETURNED_USERS, "user_id bigint")
            change.create(RETENTION, _RETENTION_SCHEMA)
            change.append(RETENTION, with_retention_percentage(cohorts))
    return sink.start(
        RETENTION, events.select("user_id", "event_timestamp"), write_batch
    )
