-- Each category under each discount, against the same category without one.
WITH sales AS (
    SELECT
        category, discount, count(*) AS lines, sum(quantity)::BIGINT AS units, sum(revenue)::DECIMAL(28, 2) AS revenue,
        sum(line.profit)::DECIMAL(28, 2) AS profit, count(*) FILTER (line.profit < 0) AS loss_lines
    FROM ${report_lines} AS line
    GROUP BY category, discount
)
SELECT
    *,
    coalesce(profit / nullif(revenue, 0), 0) AS margin,
    units / lines / nullif(max(units / lines) FILTER (discount = 0) OVER (PARTITION BY category), 0) AS unit_lift
FROM sales
