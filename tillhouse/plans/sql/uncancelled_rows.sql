SELECT 'orders' AS table_name, order_id AS row_id, order_id, total_amount AS amount
FROM shop_orders
WHERE status <> 'cancelled'
UNION ALL
SELECT 'order_items', order_item_id, order_id, unit_price
FROM shop_order_items
WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE status = 'cancelled')
