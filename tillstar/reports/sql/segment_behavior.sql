-- How each customer type buys.
WITH line AS (
    SELECT *, sum(revenue) OVER (PARTITION BY customer_type, category) AS category_revenue FROM ${report_lines}
)
SELECT
    customer_type, count(DISTINCT order_id) AS orders, sum(line.revenue)::DECIMAL(28, 2) AS revenue,
    sum(line.revenue) / orders AS aov, avg(line.revenue) AS average_spend, count(*) / orders AS purchase_frequency,
    coalesce(sum(profit) / nullif(sum(line.revenue), 0), 0) AS margin,
    avg((discount > 0)::INTEGER) AS discounted_share,
    first(category ORDER BY category_revenue DESC, category) FILTER (category IS NOT NULL) AS top_category
FROM line
GROUP BY customer_type
