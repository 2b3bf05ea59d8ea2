-- The totals of each order's latest delivery.
SELECT
    order_id, source_file, min(order_date) AS order_date, count(*) AS lines, sum(quantity)::BIGINT AS units,
    sum(revenue)::DECIMAL(28, 2) AS revenue, deliveries
FROM ${latest_deliveries}
JOIN (SELECT order_id, count(DISTINCT source_file) AS deliveries FROM ${valid_rows} GROUP BY order_id) USING (order_id)
GROUP BY order_id, source_file, deliveries
