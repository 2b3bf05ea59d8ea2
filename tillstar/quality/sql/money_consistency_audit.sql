-- Per store, the lines that do not add up or repeat another.
SELECT
    store_id,
    count(*) AS lines,
    count(*) FILTER (profit <> revenue - cost) AS profit_mismatches,
    (sum(profit) - sum(revenue) + sum(cost))::DECIMAL(28, 2) AS profit_gap,
    count(*) FILTER (revenue < 0) AS refund_lines,
    count(*) FILTER (quantity = 0) AS void_lines,
    count(*) FILTER (nth_copy > 1) AS surplus_copies,
    coalesce(sum(revenue) FILTER (nth_copy > 1), 0)::DECIMAL(28, 2) AS surplus_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY fact_sales) AS nth_copy FROM fact_sales)
GROUP BY store_id
