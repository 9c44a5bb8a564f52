{{operators/typed_delivery}},
validated_users AS (
    SELECT *, nullif(concat_ws(
        '; ',
        IF({{operators/is_repeat id}}, 'Duplicate user_id', NULL),
        IF({{operators/is_repeat nullif(email, '')}}, 'Duplicate email', NULL),
        IF(contains(email, '@') AND contains(email, '.'), NULL, 'Invalid email format'),
        IF(moment IS NULL, 'Invalid signup_date timestamp', NULL)
    ), '') AS validation_errors
    FROM typed_users
),
validated_products AS (
    SELECT *, nullif(concat_ws(
        '; ',
        IF({{operators/is_repeat id}}, 'Duplicate product_id', NULL),
        IF({{functions/number price}} >= 0, NULL, 'Invalid price (must be non-negative)')
    ), '') AS validation_errors
    FROM typed_products
),
validated_orders AS (
    SELECT *, nullif(concat_ws(
        '; ',
        IF({{operators/is_repeat id}}, 'Duplicate order_id', NULL),
        IF(moment IS NULL, 'Invalid order_date timestamp', NULL),
        IF({{functions/number total_amount}} >= 0, NULL, 'Invalid total_amount (must be non-negative)'),
        IF(
            status IN ('pending', 'paid', 'cancelled', 'shipped'),
            NULL,
            'Invalid status (must be one of [''pending'', ''paid'', ''cancelled'', ''shipped''])'
        )
    ), '') AS validation_errors
    FROM typed_orders
),
validated_order_items AS (
    SELECT *, nullif(concat_ws(
        '; ',
        IF({{operators/is_repeat id}}, 'Duplicate order_item_id', NULL),
        IF({{functions/number quantity}} > 0, NULL, 'Invalid quantity (must be positive)'),
        IF({{functions/number unit_price}} >= 0, NULL, 'Invalid unit_price (must be non-negative)')
    ), '') AS validation_errors
    FROM typed_order_items
),
validated_events AS (
    SELECT *, nullif(concat_ws(
        '; ',
        IF({{operators/is_repeat id}}, 'Duplicate event_id', NULL),
        IF(moment IS NULL, 'Invalid event_timestamp', NULL),
        IF(
            event_type IN ('page_view', 'add_to_cart', 'purchase'),
            NULL,
            'Invalid event_type (must be one of [''page_view'', ''add_to_cart'', ''purchase''])'
        )
    ), '') AS validation_errors
    FROM typed_events
)
