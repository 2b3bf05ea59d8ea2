-- The distinct order dates with their calendar attributes.
SELECT DISTINCT
    order_date, year(order_date) AS cal_year, quarter(order_date) AS cal_quarter,
    strftime(order_date, '%b') AS month_name, day(order_date) AS day_of_month, dayname(order_date) AS day_name,
    isodow(order_date) >= 6 AS is_weekend
FROM ${valid_rows}
