WITH members AS (
    SELECT
        user_id,
        date_trunc('month', signup_date)::date AS signup_month,
        count(*) OVER (PARTITION BY signup_month) AS cohort_size
    FROM shop_users
),
monthly AS (
    SELECT
        signup_month,
        CAST(date_diff('month', signup_month, order_date::date) AS integer) AS month_offset,
        cohort_size,
        count(DISTINCT user_id) AS buyer_count,
        CAST(sum(total_amount) AS decimal(20, 2)) AS revenue
    FROM members JOIN shop_orders USING (user_id)
    WHERE status = 'paid' AND order_date >= signup_month
    GROUP BY ALL
)
SELECT * EXCLUDE (so_far), {{functions/hundredths [so_far, cohort_size]}} AS running_revenue_per_user
FROM (SELECT *, sum(revenue) OVER (PARTITION BY signup_month ORDER BY month_offset) AS so_far FROM monthly)
