-- Each store's month against the same month a year earlier, added up by region.
WITH stores AS (
    SELECT
        first_day, region, store_id,
        sum(revenue) FILTER (order_date >= first_day) AS later,
        sum(revenue) FILTER (order_date < first_day) AS earlier
    FROM ${calendar_months}
    JOIN ${report_lines} ON date_trunc('month', order_date) IN (first_day, first_day - INTERVAL 1 YEAR)
    WHERE first_day >= (SELECT date_trunc('month', min(order_date)) + INTERVAL 1 YEAR FROM fact_sales)
    GROUP BY first_day, region, store_id
)
SELECT
    strftime(first_day, '%Y-%m') AS sales_month, region, count(later + earlier) AS comparable_stores,
    coalesce(sum(later) FILTER (earlier IS NOT NULL), 0)::DECIMAL(28, 2) AS current_revenue,
    coalesce(sum(earlier) FILTER (later IS NOT NULL), 0)::DECIMAL(28, 2) AS prior_revenue,
    coalesce(sum(later) FILTER (earlier IS NULL), 0)::DECIMAL(28, 2) AS gained_revenue,
    coalesce(sum(earlier) FILTER (later IS NULL), 0)::DECIMAL(28, 2) AS lost_revenue,
    current_revenue / nullif(prior_revenue, 0) AS growth_ratio
FROM stores
GROUP BY first_day, region
