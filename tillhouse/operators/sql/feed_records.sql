WITH split_files AS (
    SELECT file_name, regexp_split_to_array(content, '\r?\n') AS lines FROM feed_files
),
feed_lines AS (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split_files
),
filled AS (
    SELECT
        *,
        line_no - row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS run,
        IF(contains(line, ':'), split_part(line, ':', 1), NULL) AS label,
        nullif(trim(substr(line, strpos(line, ':') + 1), ' '), '') AS content
    FROM feed_lines
    WHERE NOT regexp_full_match(line, '[ \t]*')
),
fields AS (
    SELECT
        file_name,
        CAST(row_number() OVER (PARTITION BY file_name ORDER BY run) AS integer) AS record_no,
        first(content ORDER BY line_no) FILTER (label = 'Transaction ID') AS transaction_id,
        first(content ORDER BY line_no) FILTER (label = 'Customer') AS customer,
        first(content ORDER BY line_no) FILTER (label = 'Amount') AS amount_text,
        first(content ORDER BY line_no) FILTER (label = 'Status') AS status,
        first(content ORDER BY line_no) FILTER (label = 'Timestamp') AS time_text
    FROM filled
    GROUP BY file_name, run
)
SELECT
    file_name,
    record_no,
    transaction_id,
    customer,
    {{functions/money amount_text}} AS amount,
    status,
    {{functions/time time_text}} AS transaction_time,
    transaction_id IS NOT NULL AND customer IS NOT NULL AND amount IS NOT NULL
        AND status IS NOT NULL AND transaction_time IS NOT NULL AS is_good
FROM fields
