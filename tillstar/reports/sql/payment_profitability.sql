-- Revenue, profit and margin per payment method.
SELECT
    payment_method, sum(line.revenue)::DECIMAL(28, 2) AS revenue, sum(line.profit)::DECIMAL(28, 2) AS profit,
    coalesce(sum(line.profit) / nullif(sum(line.revenue), 0), 0) AS margin
FROM fact_sales AS line
GROUP BY payment_method
