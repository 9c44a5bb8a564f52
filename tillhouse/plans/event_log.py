"""Event log maintenance: compaction into monthly partitions, and daily user sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.estimates import daily_user_sketches
from tillhouse.arguments import parse_day
from tillhouse.functions.clock import month_of
from tillhouse.schema import EVENTS
from tillhouse.sources.warehouse import Warehouse

USER_SKETCHES = "daily_user_sketches"
_SKETCH_SCHEMA = "event_type string, event_day date, event_count bigint, users binary"
_COMPACTED_VERSION_MARKER = "version of the compacted events"


def compact_events(warehouse: Warehouse, only_new: bool = False) -> None:
    """Compact the event log into monthly partitions, sorted by `event_timestamp`.

    Range partitioning gives tasks equal-sized ranges, so a large month is written by many tasks.
    Readers see the old files until the new ones are complete. With `only_new`, previously compacted
    data is skipped, so a daily run processes one day of events rather than the whole log.
    """
    with warehouse.change() as change:
        location, last_batch = change.version(EVENTS.name)
        compacted_location, compacted_batch = change.mark(
            _COMPACTED_VERSION_MARKER, (None, None)
        )
        after_batch = (
            compacted_batch if only_new and compacted_location == location else None
        )
        if after_batch == last_batch:
            return
        sorted_events = (
            change.read(EVENTS.name, after_batch=after_batch)
            .repartitionByRange("event_timestamp", "event_id")
            .sortWithinPartitions(month_of("event_timestamp"), "event_timestamp")
        )
        change.replace(EVENTS.name, sorted_events, after_batch=after_batch)
        change.set_mark(_COMPACTED_VERSION_MARKER, change.version(EVENTS.name))


def read_events_between(
    warehouse: Warehouse, start: date | str, end: date | str
) -> DataFrame:
    """Read events from `start` to `end` inclusive, pruning monthly partitions outside the range."""
    return warehouse.snapshot().read_between(
        EVENTS.name, parse_day(start), parse_day(end)
    )


def summarize_monthly_partitions(warehouse: Warehouse) -> DataFrame:
    """Return event, user and file counts and the first and last event timestamps per month."""
    events = warehouse.read(EVENTS.name).withColumns(
        {"file_path": F.input_file_name(), "event_month": month_of("event_timestamp")}
    )
    event_stats = events.groupBy("event_month").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )
    file_counts = events.groupBy("event_month").agg(
        F.count_distinct("file_path").alias("file_count")
    )
    return event_stats.join(file_counts, "event_month")


def write_user_sketches(warehouse: Warehouse, since: date | str | None = None) -> None:
    """Write one user sketch per day and event type; with `since`, refresh only from that day on."""
    warehouse.ensure_tables({USER_SKETCHES: _SKETCH_SCHEMA})
    with warehouse.change() as change:
        if since is None:
            change.replace(USER_SKETCHES, daily_user_sketches(change.read(EVENTS.name)))
        else:
            recent_sketches = daily_user_sketches(
                read_events_between(warehouse, since, date.max)
            )
            change.upsert(USER_SKETCHES, recent_sketches, ["event_day"])
