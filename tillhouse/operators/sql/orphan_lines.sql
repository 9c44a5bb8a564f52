WITH {{operators/typed_delivery}}
SELECT line_no, order_item_id, order_id, product_id, quantity, unit_price
FROM typed_order_items AS item ANTI JOIN typed_orders AS parent ON item.order_ref = parent.id
