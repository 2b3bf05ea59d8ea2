-- Categories within each part of the day.
WITH sales AS (
    SELECT
        is_weekend,
        CASE
            WHEN order_hour BETWEEN 5 AND 11 THEN 'morning'
            WHEN order_hour BETWEEN 12 AND 14 THEN 'afternoon'
            WHEN order_hour BETWEEN 15 AND 20 THEN 'evening'
            ELSE 'night'
        END AS time_band,
        category, count(DISTINCT order_id) AS orders, sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM ${report_lines}
    GROUP BY is_weekend, time_band, category
)
SELECT *, coalesce(revenue / nullif(sum(revenue) OVER (PARTITION BY is_weekend, time_band), 0), 0) AS band_share
FROM sales
