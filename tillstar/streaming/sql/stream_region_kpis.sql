-- Monthly cards per region.
SELECT
    region, sales_month,
    sum(line.revenue)::DECIMAL(28, 2) AS revenue, sum(line.profit)::DECIMAL(28, 2) AS profit,
    sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS orders, sum(line.revenue) / orders AS aov,
    coalesce(sum(line.profit) / nullif(sum(line.revenue), 0), 0) AS margin
FROM ${report_lines} AS line
GROUP BY region, sales_month
