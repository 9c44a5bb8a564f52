WITH {{operators/delivered_references}},
stored_ids (column_name, id) AS (
    SELECT 'user_id', user_id FROM shop_users
    UNION ALL SELECT 'product_id', product_id FROM shop_products
    UNION ALL SELECT 'order_id', order_id FROM shop_orders
)
SELECT table_name, line_no, column_name, id AS missing_id
FROM undelivered ANTI JOIN stored_ids USING (column_name, id)
