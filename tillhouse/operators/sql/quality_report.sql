WITH counts (source, check_name, observed) AS (
    SELECT 'stored', 'users_populated', count(*) FROM shop_users
    UNION ALL SELECT 'delivery', 'users_populated', count(*) FROM raw_users
    UNION ALL SELECT 'stored', 'products_populated', count(*) FROM shop_products
    UNION ALL SELECT 'delivery', 'products_populated', count(*) FROM raw_products
    UNION ALL SELECT 'stored', 'negative_amounts', count(*) FROM shop_orders WHERE total_amount < 0
    UNION ALL SELECT 'delivery', 'negative_amounts', count(*) FROM raw_orders
        WHERE {{functions/number total_amount}} < 0
    UNION ALL SELECT 'stored', 'invalid_event_types', count(*) FROM shop_events
        WHERE event_type NOT IN ('page_view', 'add_to_cart', 'purchase')
    UNION ALL SELECT 'delivery', 'invalid_event_types', count(*) FROM raw_events
        WHERE nullif(event_type, '') NOT IN ('page_view', 'add_to_cart', 'purchase')
    UNION ALL SELECT 'stored', 'orphan_order_items', count(*)
        FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'delivery', 'orphan_order_items', count(*) FROM ({{operators/orphan_lines}})
)
SELECT *, IF(ends_with(check_name, '_populated'), observed > 0, observed = 0) AS passed FROM counts
