{{operators/posted_elements}},
judged AS (
    SELECT *, coalesce(
        len(errors) = 0
        AND user_id IN (SELECT user_id FROM shop_users)
        AND (product_text IS NULL OR product_id IN (SELECT product_id FROM shop_products)),
        false
    ) AS is_storable
    FROM checked_elements
)
