-- The headline cards.
SELECT
    sum(line.revenue)::DECIMAL(28, 2) AS revenue, sum(line.profit)::DECIMAL(28, 2) AS profit,
    count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
    coalesce(sum(line.profit) / nullif(sum(line.revenue), 0), 0) AS margin
FROM fact_sales AS line
