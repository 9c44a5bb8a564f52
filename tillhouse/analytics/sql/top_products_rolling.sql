SELECT
    report_day,
    CAST(row_number() OVER (PARTITION BY report_day ORDER BY sum(revenue) DESC, product_id) AS integer)
        AS revenue_rank,
    product_id,
    CAST(sum(quantity) AS bigint) AS total_units_sold,
    CAST(sum(revenue) AS decimal(31, 2)) AS total_revenue
FROM (SELECT DISTINCT order_date::date AS report_day FROM shop_orders)
JOIN ({{analytics/paid_items}}) ON order_date::date BETWEEN report_day - 6 AND report_day
JOIN shop_products USING (product_id)
GROUP BY report_day, product_id
QUALIFY revenue_rank <= 5
