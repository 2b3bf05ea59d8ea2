-- Sales at each level of the map.
SELECT
    ['city', 'province', 'region', 'total'][bit_count(grouping(region, province, city)) + 1] AS level,
    region, province, city, count(DISTINCT store_id) AS stores, count(DISTINCT order_id) AS orders,
    sum(line.revenue)::DECIMAL(28, 2) AS revenue, sum(line.profit)::DECIMAL(28, 2) AS profit,
    sum(line.revenue) / orders AS aov, coalesce(sum(line.profit) / nullif(sum(line.revenue), 0), 0) AS margin
FROM ${report_lines} AS line
GROUP BY ROLLUP (region, province, city)
HAVING count(*) > 0
