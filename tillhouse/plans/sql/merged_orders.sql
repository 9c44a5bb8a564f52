WITH {{operators/typed_delivery}},
winners AS (
    SELECT id, user_ref, moment, status, money
    FROM typed_orders
    WHERE id IS NOT NULL AND moment IS NOT NULL AND money IS NOT NULL
        AND {{functions/number total_amount}} >= 0
        AND status IN ('pending', 'paid', 'cancelled', 'shipped')
        AND user_ref IN (SELECT user_id FROM shop_users)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
)
SELECT order_id, user_id, order_date, status, total_amount, 'unchanged' AS merge_action
FROM shop_orders ANTI JOIN winners ON id = order_id
UNION ALL
SELECT winners.*, CASE
    WHEN order_id IS NULL THEN 'inserted'
    WHEN user_ref = user_id AND moment = order_date AND money = total_amount
        AND winners.status = shop_orders.status THEN 'unchanged'
    ELSE 'updated'
END
FROM winners LEFT JOIN shop_orders ON id = order_id
