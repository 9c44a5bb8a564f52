SELECT
    order_item_id,
    order_id,
    item.product_id,
    revenue,
    count(event_id) AS view_count,
    first(event_id ORDER BY event_timestamp DESC, event_id DESC) AS view_event_id,
    max(event_timestamp) AS view_time
FROM ({{analytics/paid_items}}) AS item
LEFT JOIN (SELECT * FROM shop_events WHERE event_type = 'page_view') AS seen
    ON seen.user_id = item.user_id AND seen.product_id = item.product_id
    AND event_timestamp BETWEEN order_date - INTERVAL 168 HOURS AND order_date
GROUP BY ALL
