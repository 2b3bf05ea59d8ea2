-- Each store's products of rank three or better.
WITH sales AS (
    SELECT store_id, product, sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM fact_sales JOIN dim_product USING (product_id)
    GROUP BY store_id, product
)
SELECT
    *,
    rank() OVER (PARTITION BY store_id ORDER BY revenue DESC) AS revenue_rank,
    coalesce(revenue / nullif(sum(revenue) OVER (PARTITION BY store_id), 0), 0) AS store_share
FROM sales
QUALIFY revenue_rank <= 3
