-- The wide lines with the month and weekday of their own date.
SELECT *, strftime(order_date, '%Y-%m') AS sales_month, dayname(order_date) AS weekday FROM ${star_join_lines}
