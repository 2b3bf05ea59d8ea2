-- The product cards.
SELECT
    sum(line.revenue)::DECIMAL(28, 2) AS revenue, sum(profit)::DECIMAL(28, 2) AS profit,
    count(DISTINCT order_id) AS orders,
    coalesce(sum(line.revenue) / nullif(orders, 0), 0) AS aov,
    coalesce(sum(line.revenue) / nullif(sum(quantity), 0), 0) AS average_price
FROM fact_sales AS line
