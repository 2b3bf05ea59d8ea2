-- All measures per store and month.
WITH totals AS (
    SELECT
        store_id,
        strftime(order_date, '%Y-%m') AS sales_month,
        sum(line.revenue)::DECIMAL(28, 2) AS revenue,
        sum(profit)::DECIMAL(28, 2) AS profit,
        sum(quantity)::BIGINT AS units,
        count(DISTINCT order_id) AS orders,
        count(DISTINCT order_id) FILTER (customer_type = 'Returning') AS retained,
        count(DISTINCT order_id) FILTER (customer_type = 'New') AS acquired,
        count(*) AS lines,
        sum(line.revenue) FILTER (customer_type = 'New') AS new_revenue,
        sum(line.revenue) FILTER (customer_type = 'Returning') AS returning_revenue
    FROM fact_sales AS line
    GROUP BY store_id, sales_month
)
SELECT
    * EXCLUDE (lines, new_revenue, returning_revenue),
    revenue / orders AS aov,
    coalesce(revenue / nullif(units, 0), 0) AS average_price,
    revenue / lines AS average_spend,
    lines / orders AS purchase_frequency,
    coalesce(profit / nullif(revenue, 0), 0) AS margin,
    retained / orders AS retention,
    CASE WHEN revenue <> 0 THEN new_revenue / revenue ELSE 0 END AS new_share,
    CASE WHEN revenue <> 0 THEN returning_revenue / revenue ELSE 0 END AS returning_share
FROM totals
