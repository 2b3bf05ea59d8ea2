-- Each category's share of revenue.
SELECT *, coalesce(revenue / nullif(sum(revenue) OVER (), 0), 0) AS revenue_share FROM ${category_revenue}
