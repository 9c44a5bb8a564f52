SELECT
    file_name,
    'JOB_' || row_number() OVER (ORDER BY file_name) AS job_id,
    IF(records_ok = 0, 'error', 'ok') AS outcome,
    IF(records_ok = 0, 'error', 'finished') AS status,
    raw_lines,
    records_ok,
    transactions,
    amount_total
FROM ({{operators/feed_totals}})
