-- Every line under each visual of page 3.
WITH shown AS (
    SELECT
        *,
        unnest(['cards', 'weekday', 'segment', 'month', 'payment']) AS visual,
        unnest([NULL, weekday, customer_type, sales_month, payment_method]) AS member
    FROM ${report_lines}
), totals AS (
    SELECT
        visual, member, sum(revenue)::DECIMAL(28, 2) AS revenue, sum(profit)::DECIMAL(28, 2) AS profit,
        count(DISTINCT order_id) AS customers,
        count(DISTINCT order_id) FILTER (customer_type = 'Returning') AS retained,
        count(DISTINCT order_id) FILTER (customer_type = 'New') AS acquired,
        count(*) AS lines
    FROM shown
    GROUP BY visual, member
)
SELECT
    * EXCLUDE (lines),
    retained / customers AS retention,
    coalesce(profit / nullif(revenue, 0), 0) AS margin,
    lines / customers AS purchase_frequency,
    revenue / lines AS average_spend,
    coalesce(revenue / nullif(sum(revenue) OVER (PARTITION BY visual), 0), 0) AS revenue_share,
    customers / sum(customers) OVER (PARTITION BY visual) AS customer_share
FROM totals
