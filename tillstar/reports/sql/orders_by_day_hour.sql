-- All 168 hours of the week with their orders.
WITH week AS (
    SELECT dayname(moment) AS weekday, hour(moment) AS order_hour
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) AS hours (moment)
), cells AS (
    SELECT
        weekday AS day_name, order_hour, count(DISTINCT order_id) AS orders,
        coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue
    FROM week LEFT JOIN ${report_lines} USING (weekday, order_hour)
    GROUP BY weekday, order_hour
)
SELECT
    *,
    coalesce(orders / nullif(sum(orders) OVER (), 0), 0) AS order_share,
    rank() OVER (ORDER BY orders DESC) AS busy_rank
FROM cells
