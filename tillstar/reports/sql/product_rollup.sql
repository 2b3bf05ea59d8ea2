-- Sales at each level of the range. A parent's revenue is that of all its children.
WITH totals AS (
    SELECT
        ['size', 'product', 'category', 'total'][bit_count(grouping(category, product, product_size)) + 1] AS level,
        category, product, product_size,
        sum(revenue)::DECIMAL(28, 2) AS revenue, sum(profit)::DECIMAL(28, 2) AS profit,
        sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS orders
    FROM ${report_lines}
    GROUP BY ROLLUP (category, product, product_size)
    HAVING count(*) > 0
)
SELECT
    *,
    coalesce(revenue / nullif(units, 0), 0) AS average_price,
    CASE WHEN level <> 'total' THEN coalesce(revenue / nullif(sum(revenue) OVER siblings, 0), 0) END AS parent_share
FROM totals
WINDOW siblings AS (PARTITION BY level, if(level = 'category', NULL, category), if(level = 'size', product, NULL))
