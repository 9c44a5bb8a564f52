"""Revenue views for SQL users."""

from __future__ import annotations

from tillhouse.schema import TABLES
from tillhouse.sources.warehouse import Warehouse

VIEWS = {
    "v_daily_revenue": """
        SELECT
            CAST(order_date AS date) AS order_day,
            sum(total_amount) AS daily_revenue,
            count(*) AS total_orders
        FROM {orders}
        WHERE status = 'paid'
        GROUP BY order_day
        ORDER BY order_day DESC
    """,
    "v_top_products": """
        WITH sales AS (
            SELECT
                product_id,
                sum(quantity) AS total_units_sold,
                sum(quantity * unit_price) AS total_revenue
            FROM {order_items}
            LEFT SEMI JOIN (SELECT order_id FROM {orders} WHERE status = 'paid') USING (order_id)
            GROUP BY product_id
        )
        SELECT product_id, product_name, category, total_units_sold, total_revenue
        FROM sales JOIN {products} USING (product_id)
        ORDER BY total_revenue DESC, product_id
    """,
}


def publish_views(warehouse: Warehouse, database: str | None = None) -> None:
    """Create or replace `v_daily_revenue` and `v_top_products`, as temp views or in `database`.

    The views reference tables by name rather than by file path, so they reflect later loads.
    """
    warehouse.register_tables(database)
    view_type, prefix = ("VIEW", f"{database}.") if database else ("TEMPORARY VIEW", "")
    table_names = {table.name: prefix + table.name for table in TABLES}
    for name, query in VIEWS.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE {view_type} {prefix}{name} AS {query.format(**table_names)}"
        )
