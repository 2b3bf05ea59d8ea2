-- Each region's share of the stores that sell.
SELECT
    region, count(DISTINCT store_id) AS stores,
    count(DISTINCT store_id) / (SELECT count(DISTINCT store_id) FROM fact_sales) AS store_share
FROM ${report_lines}
GROUP BY region
