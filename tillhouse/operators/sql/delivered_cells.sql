SELECT table_name, line_no, column_name, nullif(cell, '') AS cell
FROM (
    SELECT 'users' AS table_name, * FROM raw_users
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (user_id, email, full_name, signup_date))
    UNION ALL
    SELECT 'products', * FROM raw_products
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (product_id, product_name, category, price))
    UNION ALL
    SELECT 'orders', * FROM raw_orders
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (order_id, user_id, order_date, status, total_amount)
    )
    UNION ALL
    SELECT 'order_items', * FROM raw_order_items
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (order_item_id, order_id, product_id, quantity, unit_price)
    )
    UNION ALL
    SELECT 'events', * FROM raw_events
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (event_id, user_id, event_type, product_id, event_timestamp)
    )
)
