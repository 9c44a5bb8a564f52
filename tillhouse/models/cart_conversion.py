"""Predict whether a product added to the cart will be purchased within 24 hours."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.funnels import (
    USER_PRODUCT_KEYS,
    get_cart_outcomes,
    filter_product_events,
)
from tillhouse.arguments import parse_day
from tillhouse.functions.clock import day_of
from tillhouse.models.logistic import fit_logistic_regression
from tillhouse.operators.skew import skew_join
from tillhouse.schema import EVENT_DEDUP_KEYS
from tillhouse.sources.scratch import checkpoint

_FEATURES = (
    "log1p(greatest(price, 0))",
    "price IS NULL",
    "ln((user_purchases + 3) / (user_carts + 6))",
    "ln((product_purchases + 10) / (product_carts + 20))",
    "weekday(cart_day) >= 5",
)


def predict_cart_conversion(
    events: DataFrame, products: DataFrame, cutoff: date | str
) -> DataFrame:
    """Return the purchase probability and actual outcome of each cart addition from `cutoff` on.

    Features include the price and the user's and product's conversion rates on earlier days. The
    model is trained on cart additions whose 24-hour conversion window closed before `cutoff`.
    Events are deduplicated so that retries do not bias the model.
    """
    cutoff = parse_day(cutoff)
    funnel_events = filter_product_events(events, "add_to_cart", "purchase")
    unique_events = checkpoint(funnel_events.select(*EVENT_DEDUP_KEYS).distinct())
    product_features = _get_conversion_history(unique_events, "product").join(
        products.select("product_id", "price"), "product_id", "left"
    )
    carts = checkpoint(
        get_cart_outcomes(events)
        .select(
            "event_id", *USER_PRODUCT_KEYS, "event_timestamp", "cart_day", "converted"
        )
        .transform(
            skew_join,
            _get_conversion_history(unique_events, "user"),
            ["user_id", "cart_day"],
        )
        .transform(skew_join, product_features, ["product_id", "cart_day"])
    )
    training_carts = carts.filter(F.col("cart_day") < cutoff - timedelta(days=1))
    train_df = checkpoint(training_carts.drop("event_id").distinct())
    probability = fit_logistic_regression(train_df, _FEATURES, "converted")
    return carts.filter(F.col("cart_day") >= cutoff).select(
        "event_id", probability.alias("purchase_probability"), "converted"
    )


def _get_conversion_history(events: DataFrame, entity: str) -> DataFrame:
    """Count prior cart additions and purchases per user or product, as of each of its cart days."""
    # Each window partition has at most one row per day, so its size is bounded by the date range.
    running_window = Window.partitionBy(f"{entity}_id").orderBy("cart_day")
    count_columns = ("carts", "purchases")
    return (
        events.groupBy(f"{entity}_id", day_of("event_timestamp").alias("cart_day"))
        .agg(
            F.expr("count_if(event_type = 'add_to_cart') AS carts"),
            F.expr("count_if(event_type = 'purchase') AS purchases"),
        )
        .withColumns(
            {
                f"{entity}_{c}": F.sum(c).over(running_window) - F.col(c)
                for c in count_columns
            }
        )
        .filter("carts > 0")
        .drop(*count_columns)
    )
