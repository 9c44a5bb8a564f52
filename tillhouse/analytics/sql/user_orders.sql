WITH newest AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY order_date DESC, order_id DESC) <= 10
)
SELECT user_id, order_id, order_date, status, total_amount, list(
    struct_pack(
        product_id := shop_products.product_id,
        product_name,
        quantity,
        unit_price,
        subtotal := CAST(quantity * unit_price::decimal(21, 2) AS decimal(21, 2))
    )
    ORDER BY order_item_id
) AS items
FROM newest
LEFT JOIN shop_order_items USING (order_id)
LEFT JOIN shop_products ON shop_products.product_id = shop_order_items.product_id
GROUP BY ALL
