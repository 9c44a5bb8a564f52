SELECT DISTINCT user_id, event_type, product_id, event_timestamp FROM shop_events
