WITH declared AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('users', ['user_id', 'email', 'full_name', 'signup_date']),
        ('products', ['product_id', 'product_name', 'category', 'price']),
        ('orders', ['order_id', 'user_id', 'order_date', 'status', 'total_amount']),
        ('order_items', ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price']),
        ('events', ['event_id', 'user_id', 'event_type', 'product_id', 'event_timestamp'])
    ) AS declarations (table_name, names)
),
counted AS (
    SELECT table_name, column_name, cell, count(line_no) AS lines
    FROM declared LEFT JOIN ({{operators/delivered_cells}}) USING (table_name, column_name)
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    CAST(sum(lines) AS bigint) AS row_count,
    CAST(sum(IF(cell IS NULL, lines, 0)) AS bigint) AS missing_count,
    count(cell) AS distinct_count,
    CAST(max(length(cell)) AS integer) AS max_length,
    first(cell ORDER BY lines DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    max(IF(cell IS NULL, 0, lines)) AS top_count
FROM counted
GROUP BY ALL
