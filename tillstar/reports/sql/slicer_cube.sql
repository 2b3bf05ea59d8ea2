-- Sales for every combination of four slicers.
SELECT
    grouping(city, category, payment_method, customer_type) AS rolled_up, city, category, payment_method, customer_type,
    count(*) AS lines, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
    sum(revenue)::DECIMAL(28, 2) AS revenue, sum(profit)::DECIMAL(28, 2) AS profit
FROM ${report_lines}
GROUP BY CUBE (city, category, payment_method, customer_type)
HAVING count(*) > 0
