SELECT
    order_date::date AS order_day,
    CAST(sum(total_amount) AS decimal(20, 2)) AS daily_revenue,
    count(*) AS total_orders
FROM shop_orders
WHERE status = 'paid'
GROUP BY ALL
