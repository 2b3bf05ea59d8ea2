-- The default request: quarterly category sales per region, without voids.
SELECT
    region, category, cal_year, cal_quarter,
    sum(line.revenue)::DECIMAL(28, 2) AS revenue,
    count(DISTINCT order_id) AS orders,
    sum(line.revenue) / orders AS aov,
    coalesce(sum(profit) / nullif(sum(line.revenue), 0), 0) AS margin,
    CASE
        WHEN sum(line.revenue) <> 0 THEN sum(line.revenue) FILTER (customer_type = 'Returning') / sum(line.revenue)
        ELSE 0
    END AS returning_share
FROM ${star_join_lines} AS line
WHERE quantity >= 1
GROUP BY region, category, cal_year, cal_quarter
