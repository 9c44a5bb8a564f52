WITH {{operators/validated_delivery}}
SELECT line_no, user_id, validation_errors FROM validated_users
