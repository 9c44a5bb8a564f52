"""Entry points that run reports on a dataset directory with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    activity,
    attribution,
    baskets,
    browsing,
    customers,
    estimates,
    funnels,
    orders,
    payments,
    products,
    retention,
    revenue,
)
from tillhouse.schema import ORDERS
from tillhouse.sources.dataset import Dataset


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and paid order count per day, newest first."""
    return revenue.daily_revenue(Dataset(spark, data_dir).orders)


def daily_revenue_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-01",
    end: str = "2024-12-31",
) -> DataFrame:
    """Return daily revenue from `start` to `end` inclusive, oldest first."""
    return revenue.daily_revenue_between(Dataset(spark, data_dir).orders, start, end)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with rolling 7-day sums and week-over-week changes."""
    return revenue.revenue_trend(Dataset(spark, data_dir).orders)


def order_status_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and amounts by month and status."""
    return revenue.order_status_monthly(Dataset(spark, data_dir).orders)


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time units and revenue for each product sold."""
    data = Dataset(spark, data_dir)
    return products.product_revenue(data.products, data.order_items, data.orders)


def top_products(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the top `limit` products by all-time revenue."""
    data = Dataset(spark, data_dir)
    return products.top_products(data.products, data.order_items, data.orders, limit)


def top_products_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue over the last seven days of data."""
    data = Dataset(spark, data_dir)
    return products.top_products_recent(data.products, data.order_items, data.orders)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each category."""
    data = Dataset(spark, data_dir)
    return products.top_products_per_category(
        data.products, data.order_items, data.orders
    )


def top_products_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five products by rolling 7-day revenue."""
    data = Dataset(spark, data_dir)
    return products.top_products_rolling(data.products, data.order_items, data.orders)


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes."""
    data = Dataset(spark, data_dir)
    return products.product_revenue_share(data.products, data.order_items, data.orders)


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by month and category, with subtotals."""
    data = Dataset(spark, data_dir)
    return products.category_revenue_rollup(
        data.products, data.order_items, data.orders
    )


def user_orders(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return the ten latest orders per user, or for `user_id`, with their items."""
    data = Dataset(spark, data_dir)
    return orders.user_orders(data.orders, data.order_items, data.products, user_id)


def order_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an order history response for the `user_id` value in each raw order row."""
    data = Dataset(spark, data_dir)
    requests = data.delivered(ORDERS).select("line_no", "user_id")
    return orders.build_order_history_responses(
        requests, data.orders, data.order_items, data.products
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have no items or whose total differs from the sum of their items."""
    data = Dataset(spark, data_dir)
    return orders.total_mismatches(data.orders, data.order_items)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order, spend and activity metrics per user."""
    data = Dataset(spark, data_dir)
    return customers.customer_value(data.users, data.orders, data.events)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores per buyer."""
    return customers.rfm_scores(Dataset(spark, data_dir).orders)


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by monthly signup cohort and months since signup."""
    data = Dataset(spark, data_dir)
    return customers.cohort_revenue(data.users, data.orders)


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that share an address, ignoring case and spaces."""
    return customers.duplicate_accounts(Dataset(spark, data_dir).users)


def retention_d7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-7 retention for each daily signup cohort."""
    data = Dataset(spark, data_dir)
    return retention.retention(data.users, data.events)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention for weekly cohorts from day 0 through day 30."""
    data = Dataset(spark, data_dir)
    return retention.retention_curve(data.users, data.events)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, weekly and monthly active user counts."""
    return activity.active_users(Dataset(spark, data_dir).events)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions with their funnel counts."""
    return activity.user_sessions(Dataset(spark, data_dir).events)


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event ingestion lag per day."""
    return activity.late_events(Dataset(spark, data_dir).events)


def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts and conversion rates from view to cart to purchase."""
    return funnels.funnel(Dataset(spark, data_dir).events)


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion funnel for each product."""
    data = Dataset(spark, data_dir)
    return funnels.product_funnel(data.events, data.products)


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of first views that converted to cart and purchase within a week."""
    return funnels.ordered_funnel(Dataset(spark, data_dir).events)


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of cart additions with no purchase within a day."""
    data = Dataset(spark, data_dir)
    return funnels.cart_abandonment(data.events, data.products)


def purchase_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each purchase event to its order."""
    data = Dataset(spark, data_dir)
    return attribution.purchase_order_match(data.events, data.orders, data.order_items)


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each paid item to the last preceding product view."""
    data = Dataset(spark, data_dir)
    return attribution.purchase_attribution(data.orders, data.order_items, data.events)


def feed_site_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment feed health metrics per site and day."""
    return payments.site_health(Dataset(spark, data_dir).feed_files)


def feed_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each payment in the feed to its order."""
    data = Dataset(spark, data_dir)
    return payments.payment_order_match(data.feed_files, data.orders, data.users)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in paid orders, with their lift."""
    data = Dataset(spark, data_dir)
    return baskets.bought_together(data.orders, data.order_items)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to a family of co-purchased products."""
    data = Dataset(spark, data_dir)
    return baskets.product_families(data.products, data.order_items, data.orders)


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of up to four products."""
    data = Dataset(spark, data_dir)
    return baskets.frequent_baskets(data.orders, data.order_items)


def product_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the browsing graph."""
    return browsing.product_page_rank(Dataset(spark, data_dir).events)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of paid order value."""
    return estimates.order_value_quantiles(Dataset(spark, data_dir).orders)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent users and products in the event log."""
    return estimates.heavy_hitters(Dataset(spark, data_dir).events)


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of categories."""
    data = Dataset(spark, data_dir)
    return estimates.category_overlap(data.events, data.products)
