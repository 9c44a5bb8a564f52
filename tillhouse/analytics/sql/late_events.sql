SELECT
    event_timestamp::date AS event_day,
    count(*) AS event_count,
    count(*) FILTER (created_at IS NULL) AS unknown_count,
    count(*) FILTER (created_at < event_timestamp) AS early_count,
    count(*) FILTER (created_at > event_timestamp + INTERVAL 1 HOUR) AS over_hour_count,
    count(*) FILTER (created_at > event_timestamp + INTERVAL 24 HOURS) AS over_day_count,
    floor(max(epoch_us(created_at) - epoch_us(event_timestamp)) * 0.000001)::bigint AS max_delay_seconds
FROM shop_events
GROUP BY 1
