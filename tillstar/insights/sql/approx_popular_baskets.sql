-- The exact counts of the combinations that make up two in a thousand multi-product orders.
WITH orders AS (
    SELECT string_agg(DISTINCT product_id, '+' ORDER BY product_id) AS basket
    FROM fact_sales
    GROUP BY order_id
    HAVING count(DISTINCT product_id) > 1
)
SELECT basket, count(*) AS approx_orders, (SELECT count(*) FROM orders) AS total_orders
FROM orders
GROUP BY basket
HAVING count(*) * 500 >= (SELECT count(*) FROM orders)
