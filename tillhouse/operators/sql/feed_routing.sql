SELECT
    file_name,
    IF(records_ok = 0, 'error', 'ok') AS outcome,
    IF(records_ok = 0, 'error', 'finished') AS status
FROM ({{operators/feed_totals}})
