WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS linked
    FROM ({{analytics/bought_together}})
    WHERE 20 * pair_orders >= orders_a + orders_b - pair_orders
        AND product_a IN (SELECT product_id FROM shop_products)
        AND product_b IN (SELECT product_id FROM shop_products)
),
reach (origin, product_id) AS (
    SELECT product_id, product_id FROM shop_products
    UNION
    SELECT origin, linked FROM reach JOIN links USING (product_id)
)
SELECT origin AS product_id, min(reach.product_id) AS family_id, count(*) AS family_size
FROM reach
GROUP BY origin
