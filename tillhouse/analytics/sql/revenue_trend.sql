WITH daily AS ({{analytics/daily_revenue}}),
calendar AS (
    SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::date AS order_day
    FROM daily
),
filled AS (
    SELECT
        order_day,
        coalesce(daily_revenue, 0) AS revenue,
        lag(coalesce(daily_revenue, 0), 7) OVER (ORDER BY order_day) AS week_ago
    FROM calendar LEFT JOIN daily USING (order_day)
)
SELECT
    order_day,
    revenue AS daily_revenue,
    CAST(sum(revenue) OVER (ORDER BY order_day ROWS 6 PRECEDING) AS decimal(30, 2)) AS revenue_7d,
    CAST(sum(revenue) OVER (ORDER BY order_day) AS decimal(30, 2)) AS running_revenue,
    {{functions/hundredths [100 * (revenue - week_ago), week_ago]}} AS week_change_percentage
FROM filled
