"""Order history reports and reconciliation of order totals against line items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_values import to_json_text
from tillhouse.functions.measures import item_amount, coalesce_to_zero
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.skew import skew_join

# Response messages for empty results and invalid requests.
NO_ORDERS_MESSAGE = "No orders found for this user"
MISSING_USER_ID_MESSAGE = "user_id parameter is required"
INVALID_USER_ID_MESSAGE = "user_id must be an integer"


def user_orders(
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    user_id: int | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return the latest orders per user, or for `user_id`, with nested items sorted by item id.

    An order without items gets a single all-null item. The per-user `limit` is applied before
    joining items, so high-volume shared accounts do not skew the join.
    """
    sort_order = [F.desc("order_date"), F.desc("order_id")]
    if user_id is not None:
        orders = orders.filter(F.col("user_id") == int(user_id))
    latest_orders = top_n_per_group(orders, ["user_id"], sort_order, limit, "age")
    nested_items = _nest_order_items(
        skew_join(order_items, latest_orders, ["order_id"], "left_semi"), products
    )
    default_items = F.from_json(F.lit("[{}]"), nested_items.schema["items"].dataType)
    history = latest_orders.join(nested_items, "order_id", "left").select(
        "user_id",
        "order_id",
        "order_date",
        "status",
        "total_amount",
        F.coalesce("items", default_items).alias("items"),
    )
    return history if user_id is None else history.orderBy(sort_order)


def _nest_order_items(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Collect each order's items into an array, built last because only the output needs it."""
    product_lookup = products.selectExpr(
        "product_id", "product_id AS stored_id", "product_name"
    )
    item = F.struct(
        F.col("stored_id").alias("product_id"),
        "product_name",
        "quantity",
        "unit_price",
        item_amount().alias("subtotal"),
    )
    sorted_items = F.sort_array(
        F.collect_list(F.struct("order_item_id", item.alias("item")))
    )
    return (
        skew_join(order_items, product_lookup, ["product_id"], "left")
        .groupBy("order_id")
        .agg(sorted_items["item"].alias("items"))
    )


def order_documents(
    users: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    limit: int = 10,
    user_id: int | None = None,
) -> DataFrame:
    """Return a JSON order history `document` per user, or for `user_id`, newest order first.

    An unknown `user_id` gets the same document as a user with no orders.
    """
    if user_id is not None:
        users = users.sparkSession.range(1).select(
            F.lit(user_id).cast("bigint").alias("user_id")
        )
    histories = _aggregate_order_histories(
        user_orders(orders, order_items, products, user_id, limit)
    )
    return (
        users.join(histories, "user_id", "left")
        .select(
            "user_id",
            _build_document_column(),
            F.size("order_ids").alias("order_count"),
            "item_count",
        )
        .withColumns(
            {
                "order_count": F.greatest("order_count", F.lit(0)),
                **coalesce_to_zero("item_count"),
            }
        )
    )


def build_order_history_responses(
    requests: DataFrame, orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Build an order history response for each request from its `user_id` string.

    Replaces `user_id` with `status_code`, the JSON `response`, `order_ids` and `item_count`. The
    last two are set only for status 200. A missing or non-integer `user_id` gets status 400.
    User ids are deduplicated, so each requested user's document is built only once.
    """
    validation_error_sql = rf"""CASE
        WHEN coalesce(user_id, '') = '' THEN '{MISSING_USER_ID_MESSAGE}'
        WHEN user_id NOT RLIKE r'^ *[+-]?\d+ *\z' THEN '{INVALID_USER_ID_MESSAGE}'
    END"""
    parsed_requests = requests.withColumn(
        "error", F.expr(validation_error_sql)
    ).withColumn(
        "user_id", F.expr("IF(error IS NULL, try_cast(user_id AS bigint), NULL)")
    )
    requested_orders = skew_join(
        orders, parsed_requests.select("user_id").distinct(), ["user_id"], "left_semi"
    )
    histories = _aggregate_order_histories(
        user_orders(requested_orders, order_items, products)
    )
    is_valid = F.isnull("error")
    return skew_join(parsed_requests, histories, ["user_id"], "left").select(
        *requests.drop("user_id").columns,
        F.when(is_valid, 200).otherwise(400).alias("status_code"),
        F.when(is_valid, _build_document_column())
        .otherwise(to_json_text(F.struct("error")))
        .alias("response"),
        F.when(is_valid, F.coalesce("order_ids", F.array())).alias("order_ids"),
        F.when(is_valid, F.coalesce("item_count", F.lit(0))).alias("item_count"),
    )


def order_history(
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    user_id: str | None = None,
) -> DataFrame:
    """Return the `build_order_history_responses` row for a single request."""
    request = orders.sparkSession.range(1).select(
        F.lit(user_id).cast("string").alias("user_id")
    )
    return build_order_history_responses(request, orders, order_items, products)


def _aggregate_order_histories(orders_with_items: DataFrame) -> DataFrame:
    order_struct_sql = "struct(order_id, order_date, status, total_amount, items)"
    return (
        orders_with_items.selectExpr(
            "*", f"struct(order_date, order_id, {order_struct_sql} AS body) AS dated"
        )
        .groupBy("user_id")
        .agg(
            F.expr("sort_array(collect_list(dated), false).body AS orders"),
            F.expr("sum(size(items)) AS item_count"),
        )
        .select(
            "user_id",
            to_json_text(F.struct("orders")).alias("history"),
            F.col("orders.order_id").alias("order_ids"),
            "item_count",
        )
    )


def _build_document_column() -> Column:
    empty_history = F.struct(
        F.array().alias("orders"), F.lit(NO_ORDERS_MESSAGE).alias("message")
    )
    return F.coalesce("history", to_json_text(empty_history)).alias("document")


def total_mismatches(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return orders that have no items or whose total differs from the sum of their items."""
    item_totals = order_items.groupBy("order_id").agg(
        F.count("*").alias("item_count"), F.sum(item_amount()).alias("items_amount")
    )
    return (
        orders.select("order_id", "status", "total_amount")
        .join(item_totals, "order_id", "left")
        .withColumns(coalesce_to_zero("item_count", "items_amount"))
        .withColumn("difference", F.expr("items_amount - total_amount"))
        .filter("difference != 0 OR item_count = 0")
    )
