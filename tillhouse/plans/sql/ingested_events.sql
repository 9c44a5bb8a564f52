WITH {{plans/judged_requests}}
SELECT
    batch_id,
    element_index,
    (SELECT coalesce(max(event_id), 0) FROM shop_events)
        + row_number() OVER (ORDER BY received_at, batch_id, element_index) AS event_id,
    user_id,
    event_type,
    product_id,
    event_timestamp
FROM judged
WHERE is_storable
