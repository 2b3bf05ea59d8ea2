-- Every trading day of every store, with silent days grouped by the last sale before them.
WITH selling AS (
    SELECT DISTINCT store_id, order_date, true AS sold FROM fact_sales
), store_days AS (
    SELECT store_id, order_date, sold, count(sold) OVER (PARTITION BY store_id ORDER BY order_date) AS run
    FROM (SELECT store_id, min(order_date) AS opened FROM selling GROUP BY store_id)
    JOIN (SELECT DISTINCT order_date FROM selling) ON order_date >= opened
    LEFT JOIN selling USING (store_id, order_date)
)
SELECT
    store_id, min(order_date) AS gap_start, max(order_date) AS gap_end, count(*) AS missed_days,
    max(order_date) = (SELECT max(order_date) FROM selling) AS ongoing
FROM store_days
WHERE sold IS NULL
GROUP BY store_id, run
HAVING count(*) >= 7
