SELECT * FROM ({{analytics/product_revenue}}) ORDER BY total_revenue DESC, product_id LIMIT 5
