-- Each store's and category's month against its month before.
WITH sales AS (
    SELECT driver, member, date_trunc('month', order_date) AS first_day, sum(revenue) AS revenue, sum(profit) AS profit
    FROM (SELECT *, unnest(['store', 'category']) AS driver, unnest([store, category]) AS member FROM ${report_lines})
    GROUP BY driver, member, first_day
), paired AS (
    SELECT
        coalesce(now.driver, earlier.driver) AS driver,
        coalesce(now.member, earlier.member) AS member,
        coalesce(now.first_day, earlier.first_day + INTERVAL 1 MONTH) AS first_day,
        coalesce(now.revenue, 0)::DECIMAL(28, 2) AS revenue,
        coalesce(now.profit, 0)::DECIMAL(28, 2) AS profit,
        coalesce(earlier.revenue, 0) AS earlier_revenue
    FROM sales AS now
    FULL JOIN sales AS earlier
        ON now.driver = earlier.driver
        AND now.member IS NOT DISTINCT FROM earlier.member
        AND now.first_day = earlier.first_day + INTERVAL 1 MONTH
)
SELECT
    driver, member, strftime(first_day, '%Y-%m') AS sales_month, revenue, profit,
    coalesce(revenue / nullif(sum(revenue) OVER (PARTITION BY driver, first_day), 0), 0) AS month_share,
    CASE
        WHEN first_day > (SELECT min(first_day) FROM sales) THEN revenue - earlier_revenue
    END::DECIMAL(28, 2) AS revenue_change
FROM paired
WHERE first_day <= (SELECT max(first_day) FROM sales)
