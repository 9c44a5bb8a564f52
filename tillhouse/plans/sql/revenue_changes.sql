WITH both_states AS (
    SELECT order_date, status, total_amount, 1 AS side FROM ({{plans/merged_orders}})
    UNION ALL SELECT order_date, status, total_amount, -1 FROM shop_orders
)
SELECT
    order_date::date AS order_day,
    CAST(sum(IF(side = 1, total_amount, 0)) AS decimal(20, 2)) AS daily_revenue,
    count(*) FILTER (side = 1) AS total_orders,
    CAST(sum(side * total_amount) AS decimal(21, 2)) AS revenue_change,
    CAST(sum(side) AS bigint) AS orders_change
FROM both_states
WHERE status = 'paid'
GROUP BY ALL
