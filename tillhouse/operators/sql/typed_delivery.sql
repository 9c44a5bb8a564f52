typed_users AS (
    SELECT *, {{functions/id user_id}} AS id, {{functions/time signup_date}} AS moment
    FROM raw_users
),
typed_products AS (
    SELECT *, {{functions/id product_id}} AS id, {{functions/money price}} AS money
    FROM raw_products
),
typed_orders AS (
    SELECT
        *,
        {{functions/id order_id}} AS id,
        {{functions/id user_id}} AS user_ref,
        {{functions/time order_date}} AS moment,
        {{functions/money total_amount}} AS money
    FROM raw_orders
),
typed_order_items AS (
    SELECT
        *,
        {{functions/id order_item_id}} AS id,
        {{functions/id order_id}} AS order_ref,
        {{functions/id product_id}} AS product_ref,
        {{functions/quantity quantity}} AS units,
        {{functions/money unit_price}} AS money
    FROM raw_order_items
),
typed_events AS (
    SELECT
        *,
        {{functions/id event_id}} AS id,
        {{functions/id user_id}} AS user_ref,
        {{functions/id product_id}} AS product_ref,
        {{functions/time event_timestamp}} AS moment
    FROM raw_events
)
