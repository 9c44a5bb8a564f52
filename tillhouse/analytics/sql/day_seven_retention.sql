SELECT *, {{functions/hundredths [100 * returned_users, total_signups]}} AS retention_percentage
FROM (
    SELECT
        signup_date::date AS signup_day,
        count(DISTINCT user_id) AS total_signups,
        count(DISTINCT user_id) FILTER (event_timestamp::date - signup_date::date = 7) AS returned_users
    FROM shop_users LEFT JOIN shop_events USING (user_id)
    GROUP BY 1
)
