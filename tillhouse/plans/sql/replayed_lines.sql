WITH {{plans/loaded_lines false}},
back_users AS (
    FROM (
        FROM typed_users
        WHERE contains(email, '@') AND contains(email, '.') AND moment IS NOT NULL
            AND length(email) <= 255 AND length(full_name) BETWEEN 1 AND 255
            AND id IS NOT NULL AND id NOT IN (FROM user_ids)
            AND email NOT IN (SELECT email FROM shop_users UNION ALL SELECT email FROM fit_users)
        QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
    )
    QUALIFY line_no = max(line_no) OVER (PARTITION BY email)
),
all_users AS (FROM user_ids UNION ALL SELECT id FROM back_users),
back_products AS (
    FROM typed_products
    WHERE {{functions/number price}} >= 0 AND money IS NOT NULL
        AND length(product_name) BETWEEN 1 AND 255 AND coalesce(length(category), 0) <= 100
        AND id IS NOT NULL AND id NOT IN (FROM product_ids)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
all_products AS (FROM product_ids UNION ALL SELECT id FROM back_products),
back_orders AS (
    FROM validated_orders
    WHERE coalesce(validation_errors, '') NOT LIKE '%Invalid%' AND money IS NOT NULL
        AND user_ref IN (FROM all_users) AND id IS NOT NULL AND id NOT IN (FROM order_ids)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
all_orders AS (FROM order_ids UNION ALL SELECT id FROM back_orders),
item_ids AS (SELECT id FROM fit_order_items UNION ALL SELECT order_item_id FROM shop_order_items),
back_order_items AS (
    FROM validated_order_items
    WHERE coalesce(validation_errors, '') NOT LIKE '%Invalid%' AND money IS NOT NULL AND units > 0
        AND order_ref IN (FROM all_orders) AND product_ref IN (FROM all_products)
        AND id IS NOT NULL AND id NOT IN (FROM item_ids)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
all_order_items AS (FROM item_ids UNION ALL SELECT id FROM back_order_items),
event_ids AS (SELECT id FROM fit_events UNION ALL SELECT event_id FROM shop_events),
back_events AS (
    FROM validated_events
    WHERE coalesce(validation_errors, '') NOT LIKE '%Invalid%' AND user_ref IN (FROM all_users)
        AND (coalesce(product_id, '') = '' OR product_ref IN (FROM all_products))
        AND id IS NOT NULL AND id NOT IN (FROM event_ids)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
all_events AS (FROM event_ids UNION ALL SELECT id FROM back_events)
{{plans/table_replay users}}
UNION ALL {{plans/table_replay products}}
UNION ALL {{plans/table_replay orders}}
UNION ALL {{plans/table_replay order_items}}
UNION ALL {{plans/table_replay events}}
