-- The store cards.
WITH leaders AS (
    SELECT * FROM ${top_outlets} WHERE store IS NOT NULL QUALIFY revenue = max(revenue) OVER ()
)
SELECT
    count(DISTINCT store_id) AS stores, sum(line.revenue)::DECIMAL(28, 2) AS revenue,
    count(DISTINCT order_id) AS orders,
    coalesce(sum(line.revenue) / nullif(orders, 0), 0) AS aov,
    (SELECT min(store) FROM leaders) AS top_store,
    (SELECT sum(leaders.revenue)::DECIMAL(28, 2) FROM leaders) AS top_store_sales
FROM fact_sales AS line
