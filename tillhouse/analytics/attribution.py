"""Attribution of recorded orders to tracked events.

A shared account buying a best seller has many events and many orders, so joining on user and
product would cause a many-to-many row explosion. The inputs are instead unioned and scanned in
timestamp order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.funnels import USER_PRODUCT_KEYS, filter_product_events
from tillhouse.analytics.products import get_paid_items
from tillhouse.arguments import require_positive
from tillhouse.functions.measures import item_amount
from tillhouse.operators.ordering import (
    as_of_join,
    max_before,
    with_running_aggregates,
    sum_before,
)
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import checkpoint


def purchase_order_match(
    events: DataFrame, orders: DataFrame, order_items: DataFrame, minutes: int = 10
) -> DataFrame:
    """Match each purchase event to the user's nearest order for that product within `minutes`.

    Ties are broken by lowest order id. Order columns are null for unmatched events.
    """
    require_positive(minutes=minutes)
    product_orders = (
        skew_join(order_items, orders, ["order_id"])
        .groupBy(*USER_PRODUCT_KEYS, F.col("order_date").alias("time"))
        .agg(F.expr("min(struct(order_id, status)) AS booked"))
    )
    purchases = events.filter("event_type = 'purchase'").selectExpr(
        "event_id", *USER_PRODUCT_KEYS, "event_timestamp AS time"
    )
    candidates = [f"""IF(
            abs({side}.time - time) <= INTERVAL {minutes} MINUTES,
            struct(abs({side}.time - time) AS distance, {side}.booked AS booked),
            NULL
        )""" for side in ("before", "after")]
    return (
        as_of_join(
            purchases, product_orders, USER_PRODUCT_KEYS, "time", look_ahead=True
        )
        .withColumn("nearest", F.expr(f"least({', '.join(candidates)}).booked"))
        .selectExpr(
            "event_id",
            *USER_PRODUCT_KEYS,
            "nearest.order_id",
            "nearest.status AS order_status",
        )
    )


def purchase_attribution(
    orders: DataFrame, order_items: DataFrame, events: DataFrame, hours: int = 168
) -> DataFrame:
    """Attribute each paid item to the buyer's views of the product in the `hours` before the order.

    Each item emits two boundary rows, at the start and end of its lookback window, which are sorted
    with the views. The view count is the difference between the running counts at those rows, and
    the attributed view is the last one in the window (last touch).
    """
    require_positive(hours=hours)
    items = checkpoint(
        get_paid_items(order_items, orders).select(
            "order_item_id",
            "order_id",
            *USER_PRODUCT_KEYS,
            "order_date",
            item_amount().alias("revenue"),
        )
    )
    # Timestamp ties sort as window start (-1), views (0), window end (1), so bounds are inclusive.
    window_bounds = items.selectExpr(
        "* EXCEPT (order_date)",
        f"stack(2, order_date - INTERVAL {hours} HOURS, -1, order_date, 1) AS (time, edge)",
    )
    views = filter_product_events(events, "page_view").selectExpr(
        *USER_PRODUCT_KEYS, "event_timestamp AS time", "0 AS edge", "event_id"
    )
    timeline = with_running_aggregates(
        window_bounds.unionByName(views, allowMissingColumns=True),
        USER_PRODUCT_KEYS,
        ["time", "edge", "event_id", "order_item_id"],
        {
            "views_before": sum_before("IF(edge = 0, 1, 0)"),
            "last_view": max_before("IF(edge = 0, struct(time, event_id), NULL)"),
        },
    )
    return (
        timeline.filter("edge != 0")
        .groupBy("order_item_id", "order_id", "product_id", "revenue")
        .agg(
            F.expr("sum(edge * views_before) AS view_count"),
            F.expr("max(IF(edge = 1, last_view.event_id, NULL)) AS view_event_id"),
            F.expr("max(IF(edge = 1, last_view.time, NULL)) AS view_time"),
        )
        .withColumns(
            {
                column: F.expr(f"IF(view_count > 0, {column}, NULL)")
                for column in ("view_event_id", "view_time")
            }
        )
    )
