SELECT
    product_id,
    product_name,
    CAST(sum(quantity) AS bigint) AS total_units_sold,
    CAST(sum(revenue) AS decimal(31, 2)) AS total_revenue
FROM ({{analytics/paid_items}}) JOIN shop_products USING (product_id)
WHERE order_date + INTERVAL 168 HOURS >= (SELECT max(order_date) FROM shop_orders)
GROUP BY ALL
ORDER BY total_revenue DESC, product_id
LIMIT 5
