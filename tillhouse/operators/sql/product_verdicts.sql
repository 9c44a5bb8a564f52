WITH {{operators/validated_delivery}}
SELECT line_no, product_id, validation_errors FROM validated_products
