-- The first day of every month from the first sale to the last.
SELECT unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH)) AS first_day
FROM fact_sales
