SELECT order_id, list_append($1.product_ids, product_id) AS product_ids
FROM $1 JOIN baskets USING (order_id)
WHERE product_id > $1.product_ids[-1]
QUALIFY count(*) OVER (PARTITION BY $1.product_ids, product_id) >= (FROM needed)
