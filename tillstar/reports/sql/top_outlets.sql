-- Revenue and place per store name.
SELECT
    store, sum(revenue)::DECIMAL(28, 2) AS revenue,
    if(store IS NULL, NULL, row_number() OVER (ORDER BY store IS NULL, sum(revenue) DESC, store)) AS place
FROM ${report_lines}
GROUP BY store
