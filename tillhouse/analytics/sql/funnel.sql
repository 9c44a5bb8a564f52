WITH counted AS (
    SELECT step, stage, count(event_id) AS reached
    FROM (VALUES (1, 'page_view'), (2, 'add_to_cart'), (3, 'purchase')) AS stages (step, stage)
    LEFT JOIN shop_events ON event_type = stage
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(reached) OVER steps AS previous, first(reached) OVER steps AS initial
    FROM counted
    WINDOW steps AS (ORDER BY step)
)
SELECT
    stage,
    reached AS count,
    IF(step = 1, 100, {{functions/hundredths [100 * reached, previous]}})
        AS conversion_rate_from_previous,
    {{functions/hundredths [100 * reached, initial]}} AS conversion_rate_from_start
FROM compared
