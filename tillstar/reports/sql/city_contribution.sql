-- Each city's share of revenue.
SELECT
    city, sum(line.revenue)::DECIMAL(28, 2) AS revenue,
    coalesce(sum(line.revenue) / nullif(sum(sum(line.revenue)) OVER (), 0), 0) AS revenue_share
FROM ${report_lines} AS line
GROUP BY city
