WITH catalogue AS (
    SELECT product_id, coalesce(total_revenue, 0) AS total_revenue
    FROM shop_products LEFT JOIN ({{analytics/product_revenue}}) USING (product_id)
),
ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS revenue_rank,
        sum(total_revenue) OVER best_first AS running_revenue
    FROM catalogue
    WINDOW best_first AS (ORDER BY total_revenue DESC, product_id)
)
SELECT *, CASE
    WHEN 100 * (running_revenue - total_revenue) < 80 * sum(total_revenue) OVER () THEN 'A'
    WHEN 100 * (running_revenue - total_revenue) < 95 * sum(total_revenue) OVER () THEN 'B'
    ELSE 'C'
END AS revenue_class
FROM ranked
