-- Every line under each visual of page 1.
WITH shown AS (
    SELECT
        *,
        unnest(['cards', 'month', 'store', 'category', 'product']) AS visual,
        unnest([NULL, sales_month, store, category, product]) AS member
    FROM ${report_lines}
), totals AS (
    SELECT
        visual, member, sum(revenue)::DECIMAL(28, 2) AS revenue, sum(profit)::DECIMAL(28, 2) AS profit,
        sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS orders
    FROM shown
    GROUP BY visual, member
)
SELECT
    *,
    coalesce(profit / nullif(revenue, 0), 0) AS margin,
    row_number() OVER (PARTITION BY visual ORDER BY if(visual = 'month', 0, revenue) DESC, member NULLS LAST) AS place
FROM totals
