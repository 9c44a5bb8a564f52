WITH {{operators/typed_delivery}},
delivered (table_name, column_name, line_no, content, is_stored) AS (
    SELECT 'users', 'email', line_no, nullif(email, ''), email IN (SELECT email FROM shop_users)
    FROM typed_users
    UNION ALL
    SELECT 'users', 'user_id', line_no, id::varchar, id IN (SELECT user_id FROM shop_users)
    FROM typed_users
    UNION ALL
    SELECT 'products', 'product_id', line_no, id::varchar, id IN (SELECT product_id FROM shop_products)
    FROM typed_products
    UNION ALL
    SELECT 'orders', 'order_id', line_no, id::varchar, id IN (SELECT order_id FROM shop_orders)
    FROM typed_orders
    UNION ALL
    SELECT
        'order_items', 'order_item_id', line_no, id::varchar,
        id IN (SELECT order_item_id FROM shop_order_items)
    FROM typed_order_items
    UNION ALL
    SELECT 'events', 'event_id', line_no, id::varchar, id IN (SELECT event_id FROM shop_events)
    FROM typed_events
)
SELECT
    table_name,
    line_no,
    column_name,
    min(line_no) OVER (PARTITION BY table_name, column_name, content) AS first_line_no,
    is_stored
FROM delivered
WHERE content IS NOT NULL
QUALIFY is_stored OR first_line_no < line_no
