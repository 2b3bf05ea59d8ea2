-- Each store's order values in ascending order, picked by position.
WITH placed AS (
    SELECT
        store_id, sum(revenue)::DECIMAL(28, 2) AS amount,
        row_number() OVER (PARTITION BY store_id ORDER BY sum(revenue)) AS place,
        count(*) OVER (PARTITION BY store_id) AS total
    FROM fact_sales
    GROUP BY store_id, order_id
)
SELECT
    store_id, count(*) AS orders, avg(amount) AS aov,
    min(amount) FILTER (place * 100 >= total * 25) AS p25,
    min(amount) FILTER (place * 100 >= total * 50) AS p50,
    min(amount) FILTER (place * 100 >= total * 90) AS p90,
    min(amount) FILTER (place * 100 >= total * 99) AS p99,
    max(amount) AS largest
FROM placed
GROUP BY store_id
