SELECT
    user_id,
    product_id,
    count(*) AS open_count,
    min(event_timestamp) AS first_added,
    max(event_timestamp) AS last_added
FROM shop_events AS cart
WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL AND NOT EXISTS (
    FROM shop_events
    WHERE user_id = cart.user_id AND product_id = cart.product_id AND event_type = 'purchase'
        AND event_timestamp >= cart.event_timestamp
)
GROUP BY ALL
