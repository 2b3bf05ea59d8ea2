-- The orders whose latest delivery is in a file that fails the gate, and what each falls back to.
WITH deliveries AS (
    SELECT order_id, received_at, source_file, passed, count(*) AS lines, sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM ${valid_rows} JOIN ${validation_gate} USING (source_file)
    GROUP BY ALL
), latest AS (
    FROM deliveries QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, source_file DESC) = 1
), remaining AS (
    FROM deliveries WHERE passed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, source_file DESC) = 1
), published AS (
    SELECT order_id, count(*) AS lines, sum(revenue) AS revenue FROM fact_sales GROUP BY order_id
)
SELECT
    order_id,
    CASE WHEN remaining.lines > 0 THEN 'earlier_delivery' WHEN published.lines > 0 THEN 'published' ELSE 'removed' END
        AS outcome,
    latest.source_file AS withdrawn_file, latest.lines AS withdrawn_lines, latest.revenue AS withdrawn_revenue,
    remaining.source_file AS restored_file, coalesce(remaining.lines, published.lines, 0) AS lines,
    coalesce(remaining.revenue, published.revenue, 0)::DECIMAL(28, 2) AS revenue
FROM latest LEFT JOIN remaining USING (order_id) LEFT JOIN published USING (order_id)
WHERE NOT latest.passed
