SELECT *, {{functions/hundredths [100 * cancelled_orders, total_orders]}} AS cancelled_percentage
FROM (
    SELECT
        date_trunc('month', order_date)::date AS order_month,
        count(*) AS total_orders,
        count(*) FILTER (status = 'pending') AS pending_orders,
        sum(IF(status = 'pending', total_amount, 0)) AS pending_amount,
        count(*) FILTER (status = 'paid') AS paid_orders,
        sum(IF(status = 'paid', total_amount, 0)) AS paid_amount,
        count(*) FILTER (status = 'shipped') AS shipped_orders,
        sum(IF(status = 'shipped', total_amount, 0)) AS shipped_amount,
        count(*) FILTER (status = 'cancelled') AS cancelled_orders,
        sum(IF(status = 'cancelled', total_amount, 0)) AS cancelled_amount
    FROM shop_orders
    GROUP BY ALL
)
