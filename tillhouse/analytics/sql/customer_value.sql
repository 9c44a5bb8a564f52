WITH buying AS (
    SELECT user_id, sum(total_amount) AS spent, list(order_date ORDER BY order_date) AS times
    FROM shop_orders
    WHERE status = 'paid'
    GROUP BY user_id
),
activity AS (
    SELECT user_id, count(*) AS seen, max(event_timestamp) AS last_event_time
    FROM shop_events
    GROUP BY user_id
)
SELECT
    user_id,
    coalesce(len(times), 0) AS paid_orders,
    CAST(coalesce(spent, 0) AS decimal(20, 2)) AS total_spent,
    CAST(times[1]::date - signup_date::date AS integer) AS days_to_first_order,
    CAST(times[2]::date - times[1]::date AS integer) AS days_to_second_order,
    times[-1] AS last_order_date,
    coalesce(seen, 0) AS event_count,
    last_event_time
FROM shop_users LEFT JOIN buying USING (user_id) LEFT JOIN activity USING (user_id)
