SELECT * FROM (
    SELECT table_name, line_no, column_name, CASE
        WHEN cell IS NULL THEN IF(
            table_name || '.' || column_name IN ('products.category', 'events.product_id'),
            NULL,
            'missing'
        )
        WHEN column_name IN ('email', 'full_name', 'product_name') AND length(cell) > 255
            OR column_name = 'category' AND length(cell) > 100
            OR column_name IN ('status', 'event_type') AND length(cell) > 50
            THEN 'too_long'
        WHEN ends_with(column_name, '_id') AND {{functions/id cell}} IS NULL
            OR column_name IN ('price', 'total_amount', 'unit_price')
                AND {{functions/money cell}} IS NULL
            OR column_name = 'quantity' AND {{functions/quantity cell}} IS NULL
            OR column_name IN ('signup_date', 'order_date', 'event_timestamp')
                AND {{functions/time cell}} IS NULL
            THEN 'wrong_type'
    END AS problem
    FROM ({{operators/delivered_cells}})
)
WHERE problem IS NOT NULL
