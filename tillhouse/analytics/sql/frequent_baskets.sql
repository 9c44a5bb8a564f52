WITH baskets AS (SELECT DISTINCT order_id, product_id FROM ({{analytics/paid_items}})),
needed AS (SELECT greatest(3, count(DISTINCT order_id) * 0.0002) FROM baskets),
singles AS (
    SELECT order_id, [product_id] AS product_ids FROM baskets
    QUALIFY count(*) OVER (PARTITION BY product_id) >= (FROM needed)
),
pairs AS ({{analytics/grown_sets singles}}),
triples AS ({{analytics/grown_sets pairs}}),
quadruples AS ({{analytics/grown_sets triples}})
SELECT product_ids, len(product_ids)::int AS set_size, count(*) AS basket_count
FROM (FROM singles UNION ALL FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY product_ids
