SELECT * FROM ({{analytics/daily_revenue}}) WHERE year(order_day) = 2024
