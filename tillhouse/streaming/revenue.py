"""Streaming revenue aggregations over orders and order items."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.analytics.products import SALES_COLUMNS, sales_aggregates
from tillhouse.analytics.revenue import DAILY_REVENUE_SCHEMA, aggregate_daily_revenue
from tillhouse.functions.measures import sum_columns
from tillhouse.operators.pruning import prune_to_batch_keys
from tillhouse.operators.skew import skew_join
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import written
from tillhouse.sources.warehouse import Transaction
from tillhouse.streaming.sink import Sink

DAILY_REVENUE = "live_daily_revenue"
PRODUCT_REVENUE = "live_product_revenue"
_ARRIVED_ORDERS = "live_arrived_orders"
_PENDING_ITEMS = "live_waiting_items"

_SALES_SCHEMA = "total_units_sold bigint, total_revenue decimal(31,2)"
_PRODUCT_SCHEMAS = {
    PRODUCT_REVENUE: f"product_id bigint, product_name string, category string, {_SALES_SCHEMA}",
    _ARRIVED_ORDERS: "order_id bigint, is_paid boolean",
    _PENDING_ITEMS: f"order_id bigint, product_id bigint, {_SALES_SCHEMA}",
}


def start_daily_revenue_stream(orders: DataFrame, sink: Sink) -> StreamingQuery:
    """Start a stream that updates `live_daily_revenue`. Its state is one row per day."""
    sink.warehouse.ensure_tables({DAILY_REVENUE: DAILY_REVENUE_SCHEMA})
    return sink.start_by_period(
        DAILY_REVENUE, aggregate_daily_revenue(orders), "order_day"
    )


def start_product_revenue_stream(
    products: DataFrame, order_items: DataFrame, orders: DataFrame, sink: Sink
) -> StreamingQuery:
    """Start a stream that updates `live_product_revenue` from order items and orders.

    An item is counted once both it and its order have arrived, regardless of sequence or delay.
    A stream-stream join would keep every item in state forever and send a huge order to one task.
    Instead, items are aggregated by order and product, and buffered only until their order arrives.
    """

    def write_batch(batch: DataFrame, change: Transaction) -> None:
        updates = written(
            batch.groupBy("order_id", "product_id", "is_paid").agg(*sales_aggregates())
        )
        new_orders = updates.filter("is_paid IS NOT NULL").select("order_id", "is_paid")
        new_items = updates.filter("is_paid IS NULL").drop("is_paid")
        resolved = skew_join(change.read(_PENDING_ITEMS), new_orders, ["order_id"])
        prior_orders = prune_to_batch_keys(
            change.read(_ARRIVED_ORDERS), new_items, ["order_id"]
        )
        joined = skew_join(
            new_items, prior_orders.unionByName(new_orders), ["order_id"], "left"
        )
        items = written(
            joined.unionByName(
                resolved.withColumn("waited", F.lit(True)), allowMissingColumns=True
            )
        )
        change.remove(
            _PENDING_ITEMS, items.filter("waited").select("order_id").distinct()
        )
        run_concurrently(
            change.spark,
            [
                partial(change.append, _ARRIVED_ORDERS, new_orders),
                partial(change.append, _PENDING_ITEMS, items.filter("is_paid IS NULL")),
                partial(
                    _upsert_product_revenue, change, items.filter("is_paid"), products
                ),
            ],
        )

    combined = order_items.select(
        "order_id", "product_id", "quantity", "unit_price"
    ).unionByName(
        orders.selectExpr("order_id", "status <=> 'paid' AS is_paid"),
        allowMissingColumns=True,
    )
    sink.warehouse.ensure_tables(_PRODUCT_SCHEMAS)
    return sink.start(PRODUCT_REVENUE, combined, write_batch)


def _upsert_product_revenue(
    change: Transaction, sales: DataFrame, products: DataFrame
) -> None:
    increments = sales.groupBy("product_id").agg(*sum_columns(*SALES_COLUMNS))
    totals = (
        change.read(PRODUCT_REVENUE)
        .join(increments, "product_id", "left_semi")
        .select(increments.columns)
        .unionByName(increments)
        .groupBy("product_id")
        .agg(*sum_columns(*SALES_COLUMNS))
        .join(products, "product_id")
    )
    change.upsert(PRODUCT_REVENUE, totals, ["product_id"])
