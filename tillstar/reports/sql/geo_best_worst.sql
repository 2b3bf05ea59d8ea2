-- The places with most and least revenue at each level.
WITH places AS (
    SELECT level, member, sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM (
        SELECT unnest(['region', 'province', 'city']) AS level, unnest([region, province, city]) AS member, revenue
        FROM ${report_lines}
    )
    WHERE member IS NOT NULL
    GROUP BY level, member
)
SELECT level, 'best' AS standing, member, revenue FROM places QUALIFY revenue = max(revenue) OVER (PARTITION BY level)
UNION ALL
SELECT level, 'worst', member, revenue FROM places QUALIFY revenue = min(revenue) OVER (PARTITION BY level)
