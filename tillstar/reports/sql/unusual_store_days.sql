-- Every day of every store against the median of its eight previous like weekdays.
WITH store_days AS (
    SELECT store_id, unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM fact_sales
    GROUP BY store_id
), counted AS (
    SELECT store_id, order_date, count(DISTINCT order_id) AS orders
    FROM store_days LEFT JOIN fact_sales USING (store_id, order_date)
    GROUP BY store_id, order_date
)
SELECT *, median(orders) OVER like_days AS expected, if(orders > expected, 'high', 'low') AS direction
FROM counted
WINDOW like_days AS (
    PARTITION BY store_id, isodow(order_date) ORDER BY order_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER like_days = 8 AND (orders - expected) ** 2 > 16 * (expected + 1)
