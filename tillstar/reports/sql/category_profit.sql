-- Profit per product within its category.
SELECT category, product, sum(profit)::DECIMAL(28, 2) AS profit FROM ${report_lines} GROUP BY category, product
