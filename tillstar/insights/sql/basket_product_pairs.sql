-- Brute force: every two names of every basket.
WITH items AS ${basket_items},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS holding, (SELECT count(DISTINCT order_id) FROM items) AS total
    FROM items
)
SELECT
    a.product AS product_a, b.product AS product_b, count(*) AS baskets, a.holding AS baskets_a, b.holding AS baskets_b,
    baskets / a.total AS support, baskets / a.holding AS confidence_ab, baskets / b.holding AS confidence_ba,
    baskets * a.total / (a.holding * b.holding) AS lift
FROM counted AS a
JOIN counted AS b ON a.order_id = b.order_id AND a.product < b.product
GROUP BY a.product, b.product, a.holding, b.holding, a.total
HAVING count(*) >= 2
