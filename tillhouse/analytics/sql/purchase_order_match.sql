SELECT event_id, bought.user_id, bought.product_id, order_id, status AS order_status
FROM shop_events AS bought
LEFT JOIN (SELECT * FROM shop_orders JOIN shop_order_items USING (order_id)) AS booked
    ON booked.user_id = bought.user_id AND booked.product_id = bought.product_id
    AND abs(epoch_us(order_date) - epoch_us(event_timestamp)) <= 600 * 1000000
WHERE event_type = 'purchase'
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY abs(epoch_us(order_date) - epoch_us(event_timestamp)), order_id
) = 1
