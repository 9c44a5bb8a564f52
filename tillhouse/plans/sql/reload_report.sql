WITH {{operators/delivered_references}},
bad_lines AS (
    SELECT table_name, line_no FROM undelivered
    UNION SELECT table_name, line_no FROM ({{operators/schema_violations}})
    UNION SELECT table_name, line_no FROM ({{operators/domain_violations}})
    UNION SELECT table_name, line_no FROM ({{operators/unique_violations}})
        WHERE first_line_no < line_no
),
sizes (table_name, rows_read, rows_before) AS (
    SELECT 'users', count(*), (SELECT count(*) FROM shop_users) FROM raw_users
    UNION ALL SELECT 'products', count(*), (SELECT count(*) FROM shop_products) FROM raw_products
    UNION ALL SELECT 'orders', count(*), (SELECT count(*) FROM shop_orders) FROM raw_orders
    UNION ALL SELECT 'order_items', count(*), (SELECT count(*) FROM shop_order_items)
        FROM raw_order_items
    UNION ALL SELECT 'events', count(*), (SELECT count(*) FROM shop_events) FROM raw_events
)
SELECT
    table_name,
    rows_read,
    (SELECT count(*) FROM bad_lines WHERE table_name = sizes.table_name) AS rows_bad,
    IF(EXISTS (FROM bad_lines), 'failed', 'loaded') AS status,
    IF(EXISTS (FROM bad_lines), rows_before, rows_read) AS rows_stored
FROM sizes
