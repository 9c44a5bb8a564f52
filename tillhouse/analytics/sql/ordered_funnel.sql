WITH journeys AS (
    SELECT user_id, product_id, min(event_timestamp) AS started
    FROM shop_events
    WHERE event_type = 'page_view' AND product_id IS NOT NULL
    GROUP BY ALL
),
carts AS (
    SELECT *, (
        SELECT min(event_timestamp) FROM shop_events
        WHERE user_id = journeys.user_id AND product_id = journeys.product_id
            AND event_type = 'add_to_cart'
            AND event_timestamp BETWEEN started AND started + INTERVAL 168 HOURS
    ) AS carted_at
    FROM journeys
),
outcomes AS (
    SELECT *, EXISTS (
        FROM shop_events
        WHERE user_id = carts.user_id AND product_id = carts.product_id AND event_type = 'purchase'
            AND event_timestamp BETWEEN carted_at AND started + INTERVAL 168 HOURS
    ) AS bought
    FROM carts
)
SELECT *, {{functions/hundredths [100 * purchased, viewed]}} AS conversion_percentage
FROM (
    SELECT
        started::date AS start_day,
        count(*) AS viewed,
        count(carted_at) AS carted,
        count(*) FILTER (bought) AS purchased
    FROM outcomes
    GROUP BY ALL
)
