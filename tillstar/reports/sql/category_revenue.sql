-- Revenue per category.
SELECT category, sum(revenue)::DECIMAL(28, 2) AS revenue FROM ${report_lines} GROUP BY category
