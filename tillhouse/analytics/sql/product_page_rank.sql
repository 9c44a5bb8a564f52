WITH RECURSIVE views AS (
    SELECT *, lag(product_id) OVER in_time AS origin, lag(event_timestamp) OVER in_time AS left_at
    FROM shop_events
    WHERE event_type = 'page_view' AND product_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_id ORDER BY event_timestamp, event_id)
),
edges AS (
    SELECT origin, product_id, count(*) AS weight
    FROM views
    WHERE origin <> product_id AND event_timestamp <= left_at + INTERVAL 30 MINUTES
    GROUP BY ALL
),
nodes AS (
    SELECT product_id, sum(incoming)::bigint AS in_weight, sum(outgoing)::bigint AS out_weight
    FROM (
        SELECT product_id, weight AS incoming, 0 AS outgoing FROM edges
        UNION ALL SELECT origin, 0, weight FROM edges
    )
    GROUP BY ALL
),
scores (iteration, product_id, score, in_weight, out_weight) AS (
    SELECT 0, product_id, 1 / count(*) OVER (), in_weight, out_weight FROM nodes
    UNION ALL
    SELECT
        iteration + 1,
        product_id,
        (0.15 + 0.85 * sum(IF(out_weight = 0, score, 0)) OVER ()) / count(*) OVER ()
            + 0.85 * coalesce(received, 0),
        in_weight,
        out_weight
    FROM scores LEFT JOIN (
        SELECT edges.product_id, sum(score * weight / out_weight) AS received
        FROM edges JOIN scores ON scores.product_id = origin
        GROUP BY ALL
    ) USING (product_id)
    WHERE iteration < 20
)
SELECT * EXCLUDE (iteration) FROM scores WHERE iteration = 20
