SELECT *, {{functions/hundredths [100 * abandoned_count, cart_count]}} AS abandoned_percentage
FROM (
    SELECT
        event_timestamp::date AS cart_day,
        count(*) AS cart_count,
        count(*) FILTER (NOT converted) AS abandoned_count,
        CAST(coalesce(sum(price) FILTER (NOT converted), 0) AS decimal(20, 2)) AS abandoned_value
    FROM ({{analytics/cart_outcomes}}) LEFT JOIN shop_products USING (product_id)
    GROUP BY ALL
)
