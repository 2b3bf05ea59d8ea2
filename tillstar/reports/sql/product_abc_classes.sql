-- Each store's products classed by the share of revenue that comes before them.
WITH sales AS (
    SELECT store_id, product_id, sum(line.revenue)::DECIMAL(28, 2) AS revenue
    FROM fact_sales AS line
    GROUP BY store_id, product_id
    HAVING sum(line.revenue) > 0
), running AS (
    SELECT
        *, row_number() OVER best_first AS place, sum(revenue) OVER best_first AS so_far,
        sum(revenue) OVER (PARTITION BY store_id) AS whole
    FROM sales
    WINDOW best_first AS (PARTITION BY store_id ORDER BY revenue DESC, product_id)
)
SELECT
    store_id, product_id, revenue, place, so_far / whole AS cumulative_share,
    CASE
        WHEN (so_far - revenue) * 100 < whole * 80 THEN 'A'
        WHEN (so_far - revenue) * 100 < whole * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM running
