SELECT
    '$1' AS table_name,
    line_no,
    id AS row_id,
    CASE
        WHEN line_no IN (SELECT line_no FROM back_$1) THEN 'recovered'
        WHEN id IN (FROM all_$1) THEN 'superseded'
        ELSE 'quarantined'
    END AS outcome
FROM typed_$1
WHERE line_no NOT IN (SELECT line_no FROM fit_$1)
