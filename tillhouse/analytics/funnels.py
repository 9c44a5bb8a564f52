"""Conversion funnels from page view to add-to-cart to purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.arguments import require_positive
from tillhouse.functions.clock import day_of
from tillhouse.functions.measures import (
    STAGE_COUNT_COLUMNS,
    coalesce_to_zero,
    percentage,
    stage_counts,
    stage_rates,
    sum_columns,
)
from tillhouse.operators.skew import skew_join
from tillhouse.schema import EVENT_TYPES

USER_PRODUCT_KEYS = ["user_id", "product_id"]


def filter_product_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return events of the given types with a non-null `user_id` and `product_id`."""
    product_events = events.filter("user_id IS NOT NULL AND product_id IS NOT NULL")
    return product_events.filter(F.col("event_type").isin(*event_types))


def funnel(events: DataFrame) -> DataFrame:
    """Return counts and conversion rates per stage. Rates are event-based and can exceed 100%."""
    step_rates = [
        F.expr("CAST(100 AS decimal(20,2))"),
        *(
            percentage(count, previous)
            for previous, count in zip(STAGE_COUNT_COLUMNS, STAGE_COUNT_COLUMNS[1:])
        ),
    ]
    stages = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.col(count).alias("count"),
            rate.alias("conversion_rate_from_previous"),
            percentage(count, STAGE_COUNT_COLUMNS[0]).alias(
                "conversion_rate_from_start"
            ),
        )
        for stage, count, rate in zip(EVENT_TYPES, STAGE_COUNT_COLUMNS, step_rates)
    ]
    return events.agg(*stage_counts()).select(F.inline(F.array(*stages)))


def product_funnel(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return views, cart additions, purchases, distinct viewers and conversion rates per product."""
    product_stats = (
        filter_product_events(events, *EVENT_TYPES)
        .groupBy(USER_PRODUCT_KEYS)
        .agg(*stage_counts())
        .groupBy("product_id")
        .agg(
            *sum_columns(*STAGE_COUNT_COLUMNS),
            F.expr("count_if(page_views > 0) AS viewers"),
        )
    )
    return (
        products.select("product_id", "category")
        .join(product_stats, "product_id", "left")
        .withColumns(coalesce_to_zero(*STAGE_COUNT_COLUMNS, "viewers"))
        .withColumns(stage_rates())
    )


def ordered_funnel(events: DataFrame, hours: int = 168) -> DataFrame:
    """Count user-product pairs that reach view, cart and purchase in order, by day of first view.

    The cart addition and purchase must occur within `hours` of the first view. Events with equal
    timestamps are treated as in order.
    """
    require_positive(hours=hours)
    first_views = (
        filter_product_events(events, "page_view")
        .groupBy(USER_PRODUCT_KEYS)
        .agg(F.min("event_timestamp").alias("start"))
    )
    stage_times = (
        skew_join(
            filter_product_events(events, "add_to_cart", "purchase"),
            first_views,
            USER_PRODUCT_KEYS,
        )
        .filter(f"event_timestamp BETWEEN start AND start + INTERVAL {hours} HOURS")
        .groupBy(*USER_PRODUCT_KEYS, "start")
        .agg(
            F.expr(
                "min(IF(event_type = 'add_to_cart', event_timestamp, NULL)) AS first_cart"
            ),
            F.expr(
                "max(IF(event_type = 'purchase', event_timestamp, NULL)) AS last_purchase"
            ),
        )
    )
    return (
        first_views.withColumn("is_journey", F.lit(True))
        .unionByName(stage_times, allowMissingColumns=True)
        .groupBy(day_of("start").alias("start_day"))
        .agg(
            F.expr("count(is_journey) AS viewed"),
            F.expr("count(first_cart) AS carted"),
            F.expr("count_if(last_purchase >= first_cart) AS purchased"),
        )
        .withColumn("conversion_percentage", percentage("purchased", "viewed", 5))
    )


def get_cart_outcomes(events: DataFrame) -> DataFrame:
    """Return each cart addition with its `cart_day` and whether it `converted` within 24 hours.

    The window spans two calendar days, so only the last purchase on the cart day and the first on
    the next day matter. Both are pre-aggregated into one row per join key to avoid a many-to-many
    join with individual purchases.
    """
    purchases = (
        filter_product_events(events, "purchase")
        .select("*", day_of("event_timestamp").alias("day"))
        .selectExpr("*", "explode(array(day, day - 1)) AS cart_day")
        .groupBy(*USER_PRODUCT_KEYS, "cart_day")
        .agg(
            F.expr("max(IF(day = cart_day, event_timestamp, NULL)) AS last_that_day"),
            F.expr("min(IF(day > cart_day, event_timestamp, NULL)) AS first_next_day"),
        )
    )
    carts = filter_product_events(events, "add_to_cart").withColumn(
        "cart_day", day_of("event_timestamp")
    )
    return skew_join(
        carts, purchases, [*USER_PRODUCT_KEYS, "cart_day"], "left"
    ).selectExpr(
        *carts.columns,
        """(last_that_day >= event_timestamp
            OR first_next_day <= event_timestamp + INTERVAL 24 HOURS) IS TRUE AS converted""",
    )


def cart_abandonment(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return the daily count and list-price value of cart additions not purchased in 24 hours."""
    return (
        get_cart_outcomes(events)
        .groupBy("cart_day", "product_id")
        .agg(
            F.expr("count(*) AS cart_count"),
            F.expr("count_if(NOT converted) AS abandoned_count"),
        )
        .join(products.select("product_id", "price"), "product_id", "left")
        .groupBy("cart_day")
        .agg(
            *sum_columns("cart_count", "abandoned_count"),
            F.expr("sum(abandoned_count * coalesce(price, 0))")
            .cast("decimal(20,2)")
            .alias("abandoned_value"),
        )
        .withColumn(
            "abandoned_percentage", percentage("abandoned_count", "cart_count", 5)
        )
    )
