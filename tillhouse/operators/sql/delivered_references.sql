{{operators/typed_delivery}},
referring (table_name, line_no, column_name, id) AS (
    SELECT 'orders', line_no, 'user_id', user_ref FROM typed_orders
    UNION ALL SELECT 'order_items', line_no, 'order_id', order_ref FROM typed_order_items
    UNION ALL SELECT 'order_items', line_no, 'product_id', product_ref FROM typed_order_items
    UNION ALL SELECT 'events', line_no, 'user_id', user_ref FROM typed_events
    UNION ALL SELECT 'events', line_no, 'product_id', product_ref FROM typed_events
),
delivered_ids (column_name, id) AS (
    SELECT 'user_id', id FROM typed_users
    UNION ALL SELECT 'product_id', id FROM typed_products
    UNION ALL SELECT 'order_id', id FROM typed_orders
),
undelivered AS (
    SELECT * FROM referring ANTI JOIN delivered_ids USING (column_name, id) WHERE id IS NOT NULL
)
