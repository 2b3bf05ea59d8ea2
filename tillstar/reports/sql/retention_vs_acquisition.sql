-- Returning and new customers' orders per month.
SELECT
    sales_month,
    count(DISTINCT order_id) FILTER (customer_type = 'Returning') AS retained,
    count(DISTINCT order_id) FILTER (customer_type = 'New') AS acquired
FROM ${report_lines}
GROUP BY sales_month
