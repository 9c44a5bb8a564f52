SELECT
    file_name,
    (epoch_us(end_time) - epoch_us(start_time)) // 1000 AS elapsed_time_in_millisecs,
    elapsed_time_in_millisecs / 1000 AS elapsed_time_in_secs,
    coalesce(100 * records_ok / nullif(raw_lines, 0), 0) AS valid_transac_perc,
    coalesce(nullif(records_ok, 0), -1) / coalesce(nullif(elapsed_time_in_secs, 0), 1) AS tps
FROM feed_files JOIN ({{operators/feed_totals}}) USING (file_name)
WHERE end_time IS NOT NULL
