WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS own
    FROM (SELECT DISTINCT order_id, product_id FROM ({{analytics/paid_items}}))
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS pair_orders,
    a.own AS orders_a,
    b.own AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.own * b.own) AS lift
FROM baskets AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.own, b.own
HAVING count(*) >= 2
