WITH buyers AS (
    SELECT
        user_id,
        CAST((SELECT max(order_date)::date FROM shop_orders) - max(order_date)::date AS integer)
            AS recency_days,
        count(*) AS paid_orders,
        CAST(sum(total_amount) AS decimal(20, 2)) AS total_spent
    FROM shop_orders
    WHERE status = 'paid'
    GROUP BY user_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::int AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY paid_orders) - 1) // count(*) OVER ())::int AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::int AS monetary_score
FROM buyers
