SELECT
    product_id,
    product_name,
    category,
    CAST(sum(quantity) AS bigint) AS total_units_sold,
    CAST(sum(revenue) AS decimal(31, 2)) AS total_revenue
FROM ({{analytics/paid_items}}) JOIN shop_products USING (product_id)
GROUP BY ALL
