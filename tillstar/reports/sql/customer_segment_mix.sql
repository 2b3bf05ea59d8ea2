-- Each customer type's share of revenue and of orders.
WITH segments AS (
    SELECT customer_type, sum(revenue)::DECIMAL(28, 2) AS revenue, count(DISTINCT order_id) AS orders
    FROM fact_sales
    GROUP BY customer_type
)
SELECT
    *,
    coalesce(revenue / nullif(sum(revenue) OVER (), 0), 0) AS revenue_share,
    orders / sum(orders) OVER () AS order_share
FROM segments
