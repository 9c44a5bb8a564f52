WITH {{operators/validated_delivery}}
SELECT
    id AS event_id, user_ref AS user_id, event_type, product_ref AS product_id, moment AS event_timestamp
FROM validated_events AS line
WHERE validation_errors IS NULL
    AND id IS NOT NULL AND id NOT IN (SELECT event_id FROM shop_events)
    AND user_ref IN (SELECT user_id FROM shop_users)
    AND (coalesce(line.product_id, '') = '' OR product_ref IN (SELECT product_id FROM shop_products))
