WITH {{operators/validated_delivery}},
invalid (table_name, line_no, validation_errors) AS (
    SELECT 'users', line_no, validation_errors FROM validated_users
    UNION ALL SELECT 'products', line_no, validation_errors FROM validated_products
    UNION ALL SELECT 'orders', line_no, validation_errors FROM validated_orders
    UNION ALL SELECT 'order_items', line_no, validation_errors FROM validated_order_items
    UNION ALL SELECT 'events', line_no, validation_errors FROM validated_events
)
SELECT table_name, error, count(*) AS line_count, min(line_no) AS first_line_no
FROM (SELECT *, unnest(string_split(validation_errors, '; ')) AS error FROM invalid)
GROUP BY ALL
