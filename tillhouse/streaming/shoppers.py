"""Streaming jobs that maintain each user's sessions and open cart from out-of-order events.

A late event can change existing rows, and a shared account has too many events for one state store
entry. State is therefore stored in tables, and each micro-batch is merged into them with joins. A
micro-batch writes only the changed rows and tombstones for the rows they replace.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.analytics.funnels import USER_PRODUCT_KEYS, filter_product_events
from tillhouse.functions.measures import sum_columns
from tillhouse.operators.sessions import (
    SESSION_GAP,
    merge_session_fragments,
    build_session_fragments,
)
from tillhouse.operators.skew import skew_join
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import checkpoint, written, materialize_with_metrics
from tillhouse.sources.warehouse import Transaction
from tillhouse.streaming.sink import Sink

SESSIONS = "live_sessions"
OPEN_CARTS = "live_open_carts"
_CART_EVENTS = "live_cart_moments"

_SESSION_SCHEMA = (
    "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, event_count bigint, "
    "page_views bigint, add_to_carts bigint, purchases bigint"
)
_CART_SCHEMAS = {
    OPEN_CARTS: (
        "user_id bigint, product_id bigint, open_count bigint, first_added timestamp_ntz, "
        "last_added timestamp_ntz"
    ),
    _CART_EVENTS: (
        "user_id bigint, product_id bigint, time timestamp_ntz, additions bigint, purchases bigint"
    ),
}


def start_sessions_stream(events: DataFrame, sink: Sink) -> StreamingQuery:
    """Start a stream that updates `live_sessions`. Late events may extend or merge sessions."""
    sink.warehouse.ensure_tables({SESSIONS: _SESSION_SCHEMA})
    session_events = events.select("user_id", "event_type", "event_timestamp")
    return sink.start(SESSIONS, session_events, _update_sessions)


def _update_sessions(batch: DataFrame, change: Transaction) -> None:
    """Merge the batch with stored sessions within `SESSION_GAP` of its time range per user."""
    first_day = (F.min("session_start") - F.lit(SESSION_GAP)).cast("date")
    fragments, metrics = materialize_with_metrics(
        build_session_fragments(batch),
        since=F.greatest(first_day, F.expr("DATE '0001-01-01'")),
    )
    user_bounds = fragments.groupBy("user_id").agg(
        (F.min("session_start") - F.lit(SESSION_GAP)).alias("reach_start"),
        (F.max("session_end") + F.lit(SESSION_GAP)).alias("reach_end"),
    )
    affected = checkpoint(
        change.read_between(SESSIONS, metrics["since"])
        .join(user_bounds, "user_id")
        .filter("session_end >= reach_start AND session_start <= reach_end")
        .select(fragments.columns)
    )
    change.remove(SESSIONS, affected.select("user_id", "session_start"))
    change.append(SESSIONS, merge_session_fragments(fragments.unionByName(affected)))


def start_open_carts_stream(events: DataFrame, sink: Sink) -> StreamingQuery:
    """Start a stream that updates `live_open_carts`: additions with no purchase then or later."""
    sink.warehouse.ensure_tables(_CART_SCHEMAS)
    cart_events = filter_product_events(events, "add_to_cart", "purchase").selectExpr(
        *USER_PRODUCT_KEYS,
        "event_timestamp AS time",
        "IF(event_type = 'add_to_cart', 1L, 0L) AS additions",
        "IF(event_type = 'purchase', 1L, 0L) AS purchases",
    )
    return sink.start(OPEN_CARTS, cart_events, _update_carts)


def _update_carts(batch: DataFrame, change: Transaction) -> None:
    """Update carts, keeping only the latest purchase and later additions per user and product."""
    batch = checkpoint(batch)
    batch_keys = written(batch.select(USER_PRODUCT_KEYS).distinct())
    stored_events = skew_join(
        change.read(_CART_EVENTS), batch_keys, USER_PRODUCT_KEYS, "left_semi"
    )
    cart_events = batch.unionByName(stored_events)
    latest_purchases = (
        cart_events.filter("purchases > 0")
        .groupBy(USER_PRODUCT_KEYS)
        .agg(F.max("time").alias("last_purchase"))
    )
    cart_state = checkpoint(
        skew_join(cart_events, latest_purchases, USER_PRODUCT_KEYS, "left")
        .filter("last_purchase IS NULL OR time >= last_purchase")
        .groupBy(*USER_PRODUCT_KEYS, "time")
        .agg(*sum_columns("additions", "purchases"))
    )
    open_carts = (
        cart_state.filter("purchases = 0")
        .groupBy(USER_PRODUCT_KEYS)
        .agg(
            F.sum("additions").alias("open_count"),
            F.min("time").alias("first_added"),
            F.max("time").alias("last_added"),
        )
    )

    def upsert(table: str, df: DataFrame) -> None:
        change.remove(table, batch_keys)
        change.append(table, df)

    upserts = [
        partial(upsert, _CART_EVENTS, cart_state),
        partial(upsert, OPEN_CARTS, open_carts),
    ]
    run_concurrently(change.spark, upserts)
