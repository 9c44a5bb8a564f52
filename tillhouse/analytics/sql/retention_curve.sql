WITH expected AS (
    SELECT user_id, signup_date::date AS signup_day, unnest(range(31))::int AS day_offset FROM shop_users
),
active AS (SELECT DISTINCT user_id AS visitor, event_timestamp::date AS event_day FROM shop_events)
SELECT *, {{functions/hundredths [100 * returned_users, total_signups]}} AS retention_percentage
FROM (
    SELECT
        date_trunc('week', signup_day)::date AS signup_week,
        day_offset,
        count(*) AS total_signups,
        count(visitor) AS returned_users
    FROM expected LEFT JOIN active ON visitor = user_id AND event_day = signup_day + day_offset
    GROUP BY ALL
)
