WITH {{operators/validated_delivery}}
SELECT line_no, order_item_id, validation_errors FROM validated_order_items
