-- The member with most revenue on each topic, its share and its lead over the second.
WITH lines AS (
    SELECT category, store, region, customer_type, weekday, revenue, CASE
        WHEN order_hour BETWEEN 5 AND 11 THEN 'morning'
        WHEN order_hour BETWEEN 12 AND 14 THEN 'afternoon'
        WHEN order_hour BETWEEN 15 AND 20 THEN 'evening'
        ELSE 'night'
    END AS time_band
    FROM ${report_lines}
), members AS (
    SELECT topic, leader, sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM (UNPIVOT lines ON COLUMNS(* EXCLUDE revenue) INTO NAME topic VALUE leader)
    GROUP BY topic, leader
)
SELECT
    *,
    coalesce(revenue / nullif((SELECT sum(revenue) FROM fact_sales), 0), 0) AS revenue_share,
    lead(leader) OVER best_first AS runner_up,
    revenue / nullif(lead(revenue) OVER best_first, 0) AS lead_ratio
FROM members
WINDOW best_first AS (PARTITION BY topic ORDER BY revenue DESC, leader)
QUALIFY row_number() OVER best_first = 1
