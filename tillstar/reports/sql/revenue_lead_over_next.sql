-- Stores and categories by revenue, each against the next.
WITH members AS (
    SELECT 'store' AS level, store AS member, revenue FROM ${top_outlets}
    UNION ALL SELECT 'category', category, revenue FROM ${category_revenue}
)
SELECT
    level, member, row_number() OVER downwards AS place, revenue, lead(member) OVER downwards AS next_member,
    (revenue - lead(revenue) OVER downwards)::DECIMAL(28, 2) AS lead_amount,
    revenue / nullif(lead(revenue) OVER downwards, 0) AS lead_ratio
FROM members
WHERE member IS NOT NULL
WINDOW downwards AS (PARTITION BY level ORDER BY revenue DESC, member)
