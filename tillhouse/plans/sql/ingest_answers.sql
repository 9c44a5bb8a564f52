WITH {{plans/judged_requests}}
SELECT
    batch_id,
    CASE WHEN count(element_index) = 0 THEN 400 WHEN bool_and(is_storable) THEN 201 ELSE 207 END
        AS status_code,
    count(*) FILTER (is_storable) AS inserted,
    count(*) FILTER (NOT is_storable) AS rejected,
    coalesce(list(element_index ORDER BY element_index) FILTER (NOT is_storable), [])
        AS rejected_indexes
FROM (SELECT batch_id FROM bodies) LEFT JOIN judged USING (batch_id)
GROUP BY batch_id
