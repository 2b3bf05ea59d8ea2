-- Products ranked by revenue and by profit.
WITH sales AS (
    SELECT product, sum(revenue)::DECIMAL(28, 2) AS revenue, sum(profit)::DECIMAL(28, 2) AS profit
    FROM fact_sales JOIN dim_product USING (product_id)
    GROUP BY product
)
SELECT
    *,
    coalesce(profit / nullif(revenue, 0), 0) AS margin,
    rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
    rank() OVER (ORDER BY profit DESC) AS profit_rank,
    profit_rank - revenue_rank AS rank_gap
FROM sales
