SELECT
    file_name,
    site_name,
    count(record_no) AS raw_lines,
    count(*) FILTER (is_good) AS records_ok,
    count(*) FILTER (is_good) AS transactions,
    CAST(coalesce(sum(amount) FILTER (is_good), 0) AS decimal(20, 2)) AS amount_total
FROM feed_files LEFT JOIN ({{operators/feed_records}}) USING (file_name)
GROUP BY ALL
