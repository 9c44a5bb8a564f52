WITH {{plans/loaded_lines false}},
products AS (
    SELECT product_id, product_name, category FROM shop_products
    UNION ALL SELECT id, product_name, nullif(category, '') FROM fit_products
),
all_orders AS (SELECT order_id, status FROM shop_orders UNION ALL SELECT id, status FROM fit_orders),
items AS (
    SELECT order_id, product_id, quantity, unit_price FROM shop_order_items
    UNION ALL SELECT order_ref, product_ref, units, money FROM fit_order_items
)
SELECT
    product_id,
    product_name,
    category,
    CAST(sum(quantity) AS bigint) AS total_units_sold,
    CAST(sum(quantity * unit_price::decimal(21, 2)) AS decimal(31, 2)) AS total_revenue
FROM items JOIN all_orders USING (order_id) JOIN products USING (product_id)
WHERE status = 'paid'
GROUP BY ALL
