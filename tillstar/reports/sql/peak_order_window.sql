-- The best three hours in a row of each store and of the chain, which has its hours even without lines.
WITH hourly AS (
    SELECT store_id, start_hour, count(DISTINCT order_id) FILTER (order_hour = start_hour) AS in_hour
    FROM (
        SELECT unnest([store_id, NULL]) AS store_id, order_id, order_hour FROM fact_sales
        UNION ALL SELECT NULL, NULL, NULL
    ), range(24) AS hours(start_hour)
    GROUP BY store_id, start_hour
), spans AS (
    SELECT
        store_id, start_hour, start_hour + 3 AS end_hour,
        (
            sum(in_hour) OVER (PARTITION BY store_id ORDER BY start_hour ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
        )::BIGINT AS orders,
        coalesce(orders / nullif(sum(in_hour) OVER (PARTITION BY store_id), 0), 0) AS order_share
    FROM hourly
)
SELECT * FROM spans WHERE end_hour <= 24 QUALIFY orders = max(orders) OVER (PARTITION BY store_id)
