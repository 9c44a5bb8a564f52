SELECT *, row_number() OVER (ORDER BY order_day) AS row_no FROM ({{analytics/daily_revenue}})
