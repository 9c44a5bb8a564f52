SELECT
    order_item_id,
    order_id,
    product_id,
    user_id,
    order_date,
    quantity,
    CAST(quantity * unit_price::decimal(21, 2) AS decimal(21, 2)) AS revenue
FROM shop_order_items JOIN shop_orders USING (order_id)
WHERE status = 'paid'
