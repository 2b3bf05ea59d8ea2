-- Every line under each visual of page 4.
WITH shown AS (
    SELECT *, unnest(['cards', 'region', 'city', 'store']) AS visual, unnest([NULL, region, city, store]) AS member
    FROM ${report_lines}
), with_store_revenue AS (
    SELECT *, sum(revenue) OVER (PARTITION BY visual, member, store) AS store_revenue FROM shown
), totals AS (
    SELECT
        visual, member, count(DISTINCT store_id) AS stores,
        sum(revenue)::DECIMAL(28, 2) AS revenue, sum(profit)::DECIMAL(28, 2) AS profit,
        count(DISTINCT order_id) AS orders,
        first(store ORDER BY store_revenue DESC, store) FILTER (store IS NOT NULL) AS top_store
    FROM with_store_revenue
    GROUP BY visual, member
)
SELECT
    * EXCLUDE (top_store),
    revenue / orders AS aov,
    coalesce(profit / nullif(revenue, 0), 0) AS margin,
    coalesce(revenue / nullif((SELECT sum(revenue) FROM fact_sales), 0), 0) AS revenue_share,
    stores / (SELECT count(DISTINCT store_id) FROM fact_sales) AS store_share,
    top_store
FROM totals
