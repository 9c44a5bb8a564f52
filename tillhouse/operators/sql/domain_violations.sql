SELECT * FROM ({{operators/delivered_cells}})
WHERE column_name IN ('price', 'total_amount', 'unit_price') AND {{functions/money cell}} < 0
    OR column_name = 'quantity' AND {{functions/quantity cell}} <= 0
    OR column_name = 'status' AND cell NOT IN ('pending', 'paid', 'cancelled', 'shipped')
    OR column_name = 'event_type' AND cell NOT IN ('page_view', 'add_to_cart', 'purchase')
