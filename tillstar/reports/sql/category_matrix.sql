-- Products under their categories, with subtotals.
SELECT
    CASE grouping(category, product) WHEN 0 THEN 'product' WHEN 1 THEN 'category' ELSE 'total' END AS level,
    category, product,
    sum(line.revenue)::DECIMAL(28, 2) AS revenue, sum(line.profit)::DECIMAL(28, 2) AS profit,
    count(DISTINCT order_id) AS orders, sum(line.revenue) / orders AS aov,
    coalesce(sum(line.revenue) / nullif(sum(quantity), 0), 0) AS average_price,
    coalesce(sum(line.profit) / nullif(sum(line.revenue), 0), 0) AS margin
FROM ${report_lines} AS line
GROUP BY ROLLUP (category, product)
HAVING count(*) > 0
