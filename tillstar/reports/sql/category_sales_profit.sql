-- Revenue and profit per category.
SELECT category, sum(revenue)::DECIMAL(28, 2) AS revenue, sum(profit)::DECIMAL(28, 2) AS profit
FROM ${report_lines}
GROUP BY category
