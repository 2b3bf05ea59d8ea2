-- Revenue and profit per month.
SELECT sales_month, sum(revenue)::DECIMAL(28, 2) AS revenue, sum(profit)::DECIMAL(28, 2) AS profit
FROM ${report_lines}
GROUP BY sales_month
