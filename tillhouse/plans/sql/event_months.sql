SELECT
    date_trunc('month', event_timestamp)::date AS event_month,
    count(*) AS event_count,
    count(DISTINCT user_id) AS user_count,
    min(event_timestamp) AS first_event,
    max(event_timestamp) AS last_event
FROM shop_events
GROUP BY ALL
