WITH itemised AS (
    SELECT
        order_id,
        status,
        total_amount,
        count(order_item_id) AS item_count,
        CAST(coalesce(sum(quantity * unit_price::decimal(21, 2)), 0) AS decimal(31, 2)) AS items_amount
    FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
    GROUP BY ALL
)
SELECT *, items_amount - total_amount AS difference
FROM itemised
WHERE item_count = 0 OR items_amount <> total_amount
