WITH active AS (
    SELECT *, min(active_day) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, event_timestamp::date AS active_day FROM shop_events)
),
calendar AS (
    SELECT unnest(generate_series(min(active_day), max(active_day), INTERVAL 1 DAY))::date AS event_day
    FROM active
)
SELECT
    event_day,
    count(DISTINCT user_id) FILTER (active_day = event_day) AS daily_users,
    count(DISTINCT user_id) FILTER (active_day >= event_day - 6) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users,
    count(DISTINCT user_id) FILTER (first_day = event_day) AS new_users
FROM calendar LEFT JOIN active ON active_day BETWEEN event_day - 29 AND event_day
GROUP BY event_day
