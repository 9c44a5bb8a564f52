WITH {{plans/loaded_lines true}}
SELECT
    table_name,
    rows_read,
    rows_invalid,
    rows_read - rows_invalid - rows_fit AS rows_breaking,
    IF(rows_breaking = 0, rows_fit, 0) AS rows_inserted,
    IF(rows_breaking = 0, 'loaded', 'failed') AS status
FROM line_counts
