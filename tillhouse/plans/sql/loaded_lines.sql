-- $1 is true for a strict load, in which a table with a breaking line keeps none.
{{operators/validated_delivery}},
fit_users AS (
    SELECT * FROM validated_users
    WHERE validation_errors IS NULL AND length(email) <= 255 AND length(full_name) BETWEEN 1 AND 255
        AND id IS NOT NULL AND id NOT IN (SELECT user_id FROM shop_users)
        AND email NOT IN (SELECT email FROM shop_users)
),
new_users AS (
    SELECT * FROM fit_users WHERE NOT $1 OR (SELECT count(*) FROM fit_users)
        = (SELECT count(*) FROM validated_users WHERE validation_errors IS NULL)
),
user_ids AS (SELECT id FROM new_users UNION ALL SELECT user_id FROM shop_users),
fit_products AS (
    SELECT * FROM validated_products
    WHERE validation_errors IS NULL AND money IS NOT NULL
        AND length(product_name) BETWEEN 1 AND 255 AND coalesce(length(category), 0) <= 100
        AND id IS NOT NULL AND id NOT IN (SELECT product_id FROM shop_products)
),
new_products AS (
    SELECT * FROM fit_products WHERE NOT $1 OR (SELECT count(*) FROM fit_products)
        = (SELECT count(*) FROM validated_products WHERE validation_errors IS NULL)
),
product_ids AS (SELECT id FROM new_products UNION ALL SELECT product_id FROM shop_products),
fit_orders AS (
    SELECT * FROM validated_orders
    WHERE validation_errors IS NULL AND money IS NOT NULL AND user_ref IN (FROM user_ids)
        AND id IS NOT NULL AND id NOT IN (SELECT order_id FROM shop_orders)
),
new_orders AS (
    SELECT * FROM fit_orders WHERE NOT $1 OR (SELECT count(*) FROM fit_orders)
        = (SELECT count(*) FROM validated_orders WHERE validation_errors IS NULL)
),
order_ids AS (SELECT id FROM new_orders UNION ALL SELECT order_id FROM shop_orders),
fit_order_items AS (
    SELECT * FROM validated_order_items
    WHERE validation_errors IS NULL AND money IS NOT NULL AND units > 0
        AND order_ref IN (FROM order_ids) AND product_ref IN (FROM product_ids)
        AND id IS NOT NULL AND id NOT IN (SELECT order_item_id FROM shop_order_items)
),
fit_events AS (
    SELECT * FROM validated_events
    WHERE validation_errors IS NULL AND user_ref IN (FROM user_ids)
        AND (coalesce(product_id, '') = '' OR product_ref IN (FROM product_ids))
        AND id IS NOT NULL AND id NOT IN (SELECT event_id FROM shop_events)
),
line_counts (table_name, rows_read, rows_invalid, rows_fit, rows_before) AS (
    {{plans/table_line_counts users}}
    UNION ALL {{plans/table_line_counts products}}
    UNION ALL {{plans/table_line_counts orders}}
    UNION ALL {{plans/table_line_counts order_items}}
    UNION ALL {{plans/table_line_counts events}}
)
