"""Entry points that run the streaming jobs on a dataset folder.

Each streams all available input into a new warehouse in the shared scratch folder and returns the
resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.ingest import read_ingested_events
from tillhouse.schema import EVENTS, ORDER_ITEMS, ORDERS
from tillhouse.sources.dataset import Dataset
from tillhouse.streaming import events, intake, revenue, shoppers
from tillhouse.streaming.sink import Sink


def _create_dataset_and_sink(
    spark: SparkSession, data_dir: str
) -> tuple[Dataset, Sink]:
    data = Dataset(spark, data_dir)
    return data, Sink(data.new_warehouse())


def ingest_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of posted batches and return the events added to the log."""
    data, sink = _create_dataset_and_sink(spark, data_dir)
    intake.start_event_batch_stream(data.event_batch_stream(), sink).awaitTermination()
    return read_ingested_events(sink.warehouse)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue from the order stream."""
    data, sink = _create_dataset_and_sink(spark, data_dir)
    revenue.start_daily_revenue_stream(data.stream(ORDERS), sink).awaitTermination()
    return sink.warehouse.read(revenue.DAILY_REVENUE)


def stream_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product revenue from the order and order item streams."""
    data, sink = _create_dataset_and_sink(spark, data_dir)
    items = data.stream(ORDER_ITEMS)
    orders = data.stream(ORDERS)
    revenue.start_product_revenue_stream(
        data.products, items, orders, sink
    ).awaitTermination()
    return sink.warehouse.read(revenue.PRODUCT_REVENUE)


def stream_hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly funnel from the event stream."""
    data, sink = _create_dataset_and_sink(spark, data_dir)
    events.start_hourly_funnel_stream(data.stream(EVENTS), sink).awaitTermination()
    return sink.warehouse.read(events.HOURLY_FUNNEL)


def stream_retention_d7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-7 retention from the event stream."""
    data, sink = _create_dataset_and_sink(spark, data_dir)
    events.start_retention_stream(
        data.users, data.stream(EVENTS), sink
    ).awaitTermination()
    return sink.warehouse.read(events.RETENTION)


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by retries from the event stream."""
    data, sink = _create_dataset_and_sink(spark, data_dir)
    events.start_event_dedup_stream(data.stream(EVENTS), sink).awaitTermination()
    return sink.warehouse.read(events.DISTINCT_EVENTS)


def stream_open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carts still open at the end of the event stream."""
    data, sink = _create_dataset_and_sink(spark, data_dir)
    shoppers.start_open_carts_stream(data.stream(EVENTS), sink).awaitTermination()
    return sink.warehouse.read(shoppers.OPEN_CARTS)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream."""
    data, sink = _create_dataset_and_sink(spark, data_dir)
    shoppers.start_sessions_stream(data.stream(EVENTS), sink).awaitTermination()
    return sink.warehouse.read(shoppers.SESSIONS).drop("page_views", "add_to_carts")
