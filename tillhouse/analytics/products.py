"""Sales reports: units and revenue from paid order items, by product and category.

Items are aggregated per product before joining the catalogue, so best sellers do not skew the join.
Ranking ties are broken by the lower product id.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.revenue import filter_paid_orders
from tillhouse.arguments import require_positive
from tillhouse.functions.clock import day_of, month_label
from tillhouse.functions.measures import (
    item_amount,
    coalesce_to_zero,
    percentage,
    sum_columns,
)
from tillhouse.operators.ordering import (
    with_running_aggregates,
    sum_before,
    top_n_per_group,
)
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import checkpoint

SALES_COLUMNS = ("total_units_sold", "total_revenue")


def sales_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute `SALES_COLUMNS` from order items."""
    return [
        F.sum("quantity").alias(SALES_COLUMNS[0]),
        F.sum(item_amount()).alias(SALES_COLUMNS[1]),
    ]


def _sales_rollup_aggregates() -> list[Column]:
    revenue = F.expr("CAST(sum(total_revenue) AS decimal(31,2)) AS total_revenue")
    return [*sum_columns("total_units_sold"), revenue]


def _revenue_sort_order() -> list[Column]:
    return [F.desc("total_revenue"), F.asc("product_id")]


def get_paid_items(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the items of paid orders, with each order's `user_id` and `order_date`."""
    paid_orders = filter_paid_orders(orders).select("order_id", "user_id", "order_date")
    return skew_join(order_items, paid_orders, ["order_id"])


def _aggregate_product_sales(
    products: DataFrame, order_items: DataFrame, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    sales = (
        get_paid_items(order_items, orders)
        .groupBy("product_id")
        .agg(*sales_aggregates())
    )
    return products.select("product_id", "product_name", "category").join(
        sales, "product_id", how
    )


def product_revenue(
    products: DataFrame, order_items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return all-time units and revenue for each product sold, highest revenue first."""
    return _aggregate_product_sales(products, order_items, orders).orderBy(
        _revenue_sort_order()
    )


def top_products(
    products: DataFrame, order_items: DataFrame, orders: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top `limit` products by all-time revenue."""
    require_positive(limit=limit)
    return product_revenue(products, order_items, orders).limit(limit)


def top_products_recent(
    products: DataFrame,
    order_items: DataFrame,
    orders: DataFrame,
    days: int = 7,
    limit: int = 5,
) -> DataFrame:
    """Return the top products in the `days` * 24 hours up to the latest order of any status."""
    require_positive(days=days)
    cutoff = orders.select(F.max("order_date") - F.lit(timedelta(days=days))).scalar()
    recent_orders = orders.filter(F.col("order_date") >= cutoff)
    return top_products(products, order_items, recent_orders, limit).drop("category")


def top_products_per_category(
    products: DataFrame, order_items: DataFrame, orders: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top products and their revenue share per category, including the null category."""
    sales = checkpoint(_aggregate_product_sales(products, order_items, orders))
    top_sellers = top_n_per_group(
        sales, ["category"], _revenue_sort_order(), limit, "revenue_rank"
    )
    category_totals = (
        sales.groupBy("category").sum("total_revenue").toDF("group", "group_revenue")
    )
    return top_sellers.join(category_totals, F.expr("category <=> group")).select(
        "product_id",
        "category",
        "revenue_rank",
        "product_name",
        "total_revenue",
        percentage("total_revenue", "group_revenue").alias("category_percentage"),
    )


def top_products_rolling(
    products: DataFrame,
    order_items: DataFrame,
    orders: DataFrame,
    days: int = 7,
    limit: int = 5,
) -> DataFrame:
    """Return the top products over the `days` calendar days ending on each day with an order."""
    require_positive(days=days)
    daily_sales = (
        get_paid_items(order_items, orders)
        .groupBy("product_id", day_of("order_date").alias("sale_day"))
        .agg(*sales_aggregates())
        .join(products, "product_id", "left_semi")
    )
    report_days = orders.select(day_of("order_date").alias("report_day")).distinct()
    rolling_sales = (
        daily_sales.selectExpr(
            "*", f"explode(sequence(sale_day, sale_day + {days - 1})) AS report_day"
        )
        # Small enough to broadcast: at most one row per calendar day.
        .join(F.broadcast(report_days), "report_day", "left_semi")
        .groupBy("report_day", "product_id")
        .agg(*_sales_rollup_aggregates())
    )
    top_sellers = top_n_per_group(
        rolling_sales, ["report_day"], _revenue_sort_order(), limit, "revenue_rank"
    )
    return top_sellers.select(
        "report_day", "revenue_rank", "product_id", *SALES_COLUMNS
    )


def product_revenue_share(
    products: DataFrame, order_items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by cumulative revenue share.

    A product is class A if higher-ranked products account for less than 80% of total revenue,
    class B if they account for less than 95%, and class C otherwise.
    """
    product_sales = checkpoint(
        _aggregate_product_sales(products, order_items, orders, "left")
        .select("product_id", "total_revenue")
        .withColumns(coalesce_to_zero("total_revenue"))
    )
    running_aggregates = {
        "products_before": sum_before("1"),
        "revenue_before": sum_before("total_revenue"),
    }
    grand_total = product_sales.select(
        F.sum("total_revenue").cast("decimal(33,2)")
    ).scalar()
    scaled_revenue_sql = "CAST(revenue_before AS decimal(33,2)) * 100"
    return (
        with_running_aggregates(
            product_sales, [], _revenue_sort_order(), running_aggregates
        )
        .withColumn("overall", grand_total)
        .selectExpr(
            "product_id",
            "total_revenue",
            "products_before + 1 AS revenue_rank",
            "CAST(revenue_before + total_revenue AS decimal(38,2)) AS running_revenue",
            f"""CASE
                WHEN {scaled_revenue_sql} < overall * 80 THEN 'A'
                WHEN {scaled_revenue_sql} < overall * 95 THEN 'B'
                ELSE 'C'
            END AS revenue_class""",
        )
    )


def category_revenue_rollup(
    products: DataFrame, order_items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return units, revenue, orders and buyers by month and category, with all rollup totals.

    Aggregates by order, then by buyer, then by month and category. Each step counts the rows of
    the previous one, giving distinct order and buyer counts without expanding the item rows for
    each distinct aggregate.
    """
    paid_items = (
        get_paid_items(order_items, orders)
        .transform(skew_join, products.select("product_id", "category"), ["product_id"])
        .withColumn("category", F.expr("coalesce(category, '(none)')"))
    )
    # From here on, a null `category` or `order_month` marks a total across that dimension.
    per_order = (
        paid_items.withColumn("category", F.expr("explode(array(category, NULL))"))
        .groupBy(
            "order_id",
            "user_id",
            "category",
            month_label("order_date").alias("order_month"),
        )
        .agg(*sales_aggregates())
    )
    per_buyer = (
        per_order.withColumn("order_month", F.expr("explode(array(order_month, NULL))"))
        .groupBy("user_id", "category", "order_month")
        .agg(*_sales_rollup_aggregates(), F.count("*").alias("order_count"))
    )
    return (
        per_buyer.groupBy("order_month", "category")
        .agg(
            *_sales_rollup_aggregates(),
            *sum_columns("order_count"),
            F.count("*").alias("buyer_count"),
        )
        .selectExpr(
            """CASE
                WHEN order_month IS NULL THEN IF(category IS NULL, 'total', 'category')
                ELSE IF(category IS NULL, 'month', 'month_category')
            END AS level""",
            "coalesce(order_month, '(all)') AS order_month",
            "coalesce(category, '(all)') AS category",
            *SALES_COLUMNS,
            "order_count",
            "buyer_count",
        )
    )
