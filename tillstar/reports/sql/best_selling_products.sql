-- Each month's top ten by units, with their place the month before.
WITH sales AS (
    SELECT
        date_trunc('month', order_date) AS first_day, product, sum(quantity)::BIGINT AS units,
        sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM fact_sales JOIN dim_product USING (product_id)
    GROUP BY first_day, product
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY first_day ORDER BY units DESC, revenue DESC, product) AS place FROM sales
)
SELECT
    strftime(now.first_day, '%Y-%m') AS sales_month, now.place, now.product, now.units, now.revenue,
    earlier.place AS previous_place
FROM ranked AS now
LEFT JOIN ranked AS earlier ON earlier.product = now.product AND earlier.first_day = now.first_day - INTERVAL 1 MONTH
WHERE now.place <= 10
