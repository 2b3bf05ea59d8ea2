-- Revenue, profit and margin per store name.
SELECT
    store, sum(line.revenue)::DECIMAL(28, 2) AS revenue, sum(line.profit)::DECIMAL(28, 2) AS profit,
    coalesce(sum(line.profit) / nullif(sum(line.revenue), 0), 0) AS margin
FROM ${report_lines} AS line
GROUP BY store
