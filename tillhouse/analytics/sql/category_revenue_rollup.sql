WITH sold AS (
    SELECT *, strftime(order_date, '%Y-%m') AS sold_in, coalesce(category, '(none)') AS shelf
    FROM ({{analytics/paid_items}}) JOIN shop_products USING (product_id)
)
SELECT
    ['month_category', 'month', 'category', 'total'][1 + grouping(sold_in, shelf)] AS level,
    coalesce(sold_in, '(all)') AS order_month,
    coalesce(shelf, '(all)') AS category,
    CAST(sum(quantity) AS bigint) AS total_units_sold,
    CAST(sum(revenue) AS decimal(31, 2)) AS total_revenue,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT user_id) AS buyer_count
FROM sold
GROUP BY CUBE (sold_in, shelf)
HAVING count(*) > 0
