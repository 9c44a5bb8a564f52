WITH sales AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_id) AS place,
        CAST(sum(total_revenue) OVER (PARTITION BY category) AS decimal(31, 2)) AS category_revenue
    FROM ({{analytics/product_revenue}})
)
SELECT
    product_id,
    category,
    CAST(place AS integer) AS revenue_rank,
    product_name,
    total_revenue,
    {{functions/hundredths [100 * total_revenue, category_revenue]}} AS category_percentage
FROM sales
WHERE place <= 5
