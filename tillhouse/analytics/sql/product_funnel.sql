SELECT
    *,
    {{functions/hundredths [100 * add_to_carts, page_views]}} AS cart_rate,
    {{functions/hundredths [100 * purchases, add_to_carts]}} AS purchase_rate
FROM (
    SELECT
        product_id,
        category,
        count(*) FILTER (event_type = 'page_view') AS page_views,
        count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        count(DISTINCT user_id) FILTER (event_type = 'page_view') AS viewers
    FROM shop_products LEFT JOIN shop_events USING (product_id)
    GROUP BY ALL
)
