SELECT file_name, record_no, transaction_id, order_id
FROM ({{operators/feed_records}})
LEFT JOIN (SELECT * FROM shop_orders JOIN shop_users USING (user_id))
    ON trim(full_name, ' ') = customer AND total_amount = amount
    AND order_date BETWEEN transaction_time - INTERVAL 48 HOURS AND transaction_time
WHERE is_good
QUALIFY row_number() OVER (
    PARTITION BY file_name, record_no ORDER BY order_date DESC, order_id DESC
) = 1
