SELECT
    user_id,
    translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email_key,
    first(user_id) OVER (PARTITION BY email_key ORDER BY signup_date, user_id) AS first_user_id,
    count(*) OVER (PARTITION BY email_key) AS account_count
FROM shop_users
QUALIFY account_count > 1
