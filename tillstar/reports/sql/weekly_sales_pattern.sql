-- Revenue per weekday.
SELECT weekday, sum(revenue)::DECIMAL(28, 2) AS revenue FROM ${report_lines} GROUP BY weekday
