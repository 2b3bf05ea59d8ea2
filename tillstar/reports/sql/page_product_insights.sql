-- The matrix with shares of the total and profit ranks within each level.
SELECT
    *,
    coalesce(revenue / nullif(max(revenue) FILTER (level = 'total') OVER (), 0), 0) AS revenue_share,
    rank() OVER (PARTITION BY level ORDER BY profit DESC) AS profit_rank
FROM ${category_matrix}
