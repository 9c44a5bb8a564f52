"""Ready-to-run jobs that take a dataset directory as input.

Each job runs against a new warehouse in the shared scratch directory, initialized from the
dataset's stored tables, and returns the data it wrote. The source dataset is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.estimates import active_user_estimates
from tillhouse.analytics.orders import order_documents
from tillhouse.analytics.revenue import aggregate_daily_revenue
from tillhouse.functions.clock import timestamp_literal, now
from tillhouse.operators.feed import parse_records
from tillhouse.plans import event_log, exports, feed, ingest, orders
from tillhouse.plans.reload import reload_delivery
from tillhouse.plans.replay import replay_quarantine
from tillhouse.plans.views import publish_views
from tillhouse.schema import EVENTS, ORDER_ITEMS, ORDERS, PRODUCTS, USERS
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.scratch import new_scratch_path


def daily_revenue_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily revenue as CSV and return the exported rows."""
    export_dir = new_scratch_path(spark, "export")
    exports.export_daily_revenue(
        aggregate_daily_revenue(Dataset(spark, data_dir).orders), export_dir
    )
    return exports.read_daily_revenue(spark, export_dir)


def user_orders_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's order history as JSON Lines and return the documents."""
    dataset = Dataset(spark, data_dir)
    export_dir = new_scratch_path(spark, "export")
    documents_df = order_documents(
        dataset.users, dataset.orders, dataset.order_items, dataset.products
    )
    exports.export_order_documents(documents_df, export_dir)
    return exports.read_order_documents(spark, export_dir)


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event batches and return one response per batch."""
    dataset = Dataset(spark, data_dir)
    responses_df = ingest.ingest_batches(dataset.event_batches, dataset.new_warehouse())
    return responses_df.drop("received_at", "reason")


def ingest_events_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each event batch all-or-nothing and return one response per batch."""
    dataset = Dataset(spark, data_dir)
    responses_df = ingest.ingest_batches(
        dataset.event_batches, dataset.new_warehouse(), strict=True
    )
    return responses_df.select("batch_id", "status_code", "inserted", "rejected")


def ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event batches and return each response with its rejected events nested."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    ingest.ingest_batches(dataset.event_batches, warehouse)
    return ingest.read_responses(warehouse)


def assign_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event batches and return the ID and load timestamp of each stored event."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    ingest.ingest_batches(dataset.event_batches, warehouse)
    return warehouse.read(ingest.RECEIPTS)


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered orders and return all orders with their `merge_action`."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    quarantine_dir = new_scratch_path(spark, "quarantine")
    changes_df = orders.upsert_orders(
        dataset.delivered(ORDERS), warehouse, quarantine_dir
    )
    merged_df = warehouse.read(ORDERS.name).select(ORDERS.columns)
    return merged_df.join(changes_df, "order_id", "left").fillna(
        {"merge_action": "unchanged"}
    )


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete cancelled orders and return the remaining orders and order items."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    orders.delete_orders(
        dataset.orders.filter("status = 'cancelled'").select("order_id"), warehouse
    )
    remaining_orders_df = warehouse.read(ORDERS.name).selectExpr(
        "'orders' AS table_name",
        "order_id AS row_id",
        "order_id",
        "total_amount AS amount",
    )
    remaining_items_df = warehouse.read(ORDER_ITEMS.name).selectExpr(
        "'order_items' AS table_name",
        "order_item_id AS row_id",
        "order_id",
        "unit_price AS amount",
    )
    return remaining_orders_df.unionByName(remaining_items_df)


def feed_latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest state of each payment in the feed."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    feed.write_latest_transactions(
        parse_records(dataset.feed_files).filter("is_good"), warehouse
    )
    return warehouse.read(feed.TRANSACTIONS)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches and estimate active users per period using only the sketches."""
    warehouse = Dataset(spark, data_dir).new_warehouse()
    event_log.write_user_sketches(warehouse)
    return active_user_estimates(warehouse.read(event_log.USER_SKETCHES))
