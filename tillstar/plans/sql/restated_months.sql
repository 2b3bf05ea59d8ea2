-- The months whose totals differ between the fact and the fact after the upsert.
WITH versions AS (
    SELECT order_date, revenue, false AS is_after FROM fact_sales
    UNION ALL SELECT order_date, revenue, true FROM ${upsert_orders_into_fact}
)
SELECT
    strftime(order_date, '%Y-%m') AS sales_month,
    count(*) FILTER (NOT is_after) AS lines_before,
    count(*) FILTER (is_after) AS lines_after,
    coalesce(sum(revenue) FILTER (NOT is_after), 0)::DECIMAL(28, 2) AS revenue_before,
    coalesce(sum(revenue) FILTER (is_after), 0)::DECIMAL(28, 2) AS revenue_after
FROM versions
GROUP BY sales_month
HAVING lines_before <> lines_after OR revenue_before <> revenue_after
