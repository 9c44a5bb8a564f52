WITH {{plans/loaded_lines false}}
SELECT
    table_name,
    rows_read,
    rows_read - rows_fit AS rows_rejected,
    rows_fit AS rows_inserted,
    rows_before + rows_fit AS rows_stored,
    'loaded' AS status
FROM line_counts
