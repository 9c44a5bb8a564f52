SELECT *, EXISTS (
    FROM shop_events
    WHERE user_id = cart.user_id AND product_id = cart.product_id AND event_type = 'purchase'
        AND event_timestamp BETWEEN cart.event_timestamp AND cart.event_timestamp + INTERVAL 24 HOURS
) AS converted
FROM shop_events AS cart
WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL
