-- Revenue, units and place per product name.
SELECT
    product, sum(revenue)::DECIMAL(28, 2) AS revenue, sum(quantity)::BIGINT AS units,
    if(product IS NULL, NULL, row_number() OVER (ORDER BY product IS NULL, sum(revenue) DESC, product)) AS place
FROM ${report_lines}
GROUP BY product
