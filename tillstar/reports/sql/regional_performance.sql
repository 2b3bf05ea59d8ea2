-- Revenue per region.
SELECT region, sum(revenue)::DECIMAL(28, 2) AS revenue FROM ${report_lines} GROUP BY region
