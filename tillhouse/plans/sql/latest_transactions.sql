SELECT
    transaction_id,
    customer,
    amount,
    status,
    transaction_time,
    file_name,
    count(*) OVER (PARTITION BY transaction_id) AS times_seen
FROM ({{operators/feed_records}})
WHERE is_good
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY transaction_time DESC, file_name DESC, record_no DESC
) = 1
