WITH {{plans/judged_requests}},
counted AS (
    SELECT
        batch_id,
        count(element_index) AS posted,
        count(*) FILTER (is_storable) AS storable,
        count(*) FILTER (len(errors) > 0) AS rejected
    FROM (SELECT batch_id FROM bodies) LEFT JOIN judged USING (batch_id)
    GROUP BY batch_id
)
SELECT
    batch_id,
    CASE
        WHEN posted = 0 THEN 400
        WHEN storable + rejected < posted THEN 500
        WHEN rejected > 0 THEN 207
        ELSE 201
    END AS status_code,
    IF(status_code = 500, 0, storable) AS inserted,
    rejected
FROM counted
