WITH paused AS (
    SELECT *, coalesce(
        event_timestamp > lag(event_timestamp) OVER in_time + INTERVAL 30 MINUTES, true
    ) AS opens
    FROM shop_events
    WINDOW in_time AS (PARTITION BY user_id ORDER BY event_timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS session_no
    FROM paused
)
SELECT
    user_id,
    session_no,
    min(event_timestamp) AS session_start,
    max(event_timestamp) AS session_end,
    count(*) AS event_count,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered
GROUP BY ALL
