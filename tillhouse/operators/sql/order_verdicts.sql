WITH {{operators/validated_delivery}}
SELECT line_no, order_id, validation_errors FROM validated_orders
