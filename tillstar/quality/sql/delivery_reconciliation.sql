-- Each file's rows and revenue by what became of them.
WITH judged AS (
    SELECT *, (source_file, source_row) NOT IN (SELECT (source_file, source_row) FROM ${broken_rules}) AS valid
    FROM ${cleaned_rows}
), settled AS (
    SELECT *, rank() OVER (PARTITION BY valid, order_id ORDER BY received_at DESC, source_file DESC) = 1 AS latest
    FROM judged
)
SELECT
    source_file,
    count(*) AS row_count,
    count(*) FILTER (NOT valid) AS quarantined_rows,
    count(*) FILTER (valid AND NOT latest) AS superseded_rows,
    count(*) FILTER (valid AND latest) AS current_rows,
    coalesce(sum(revenue) FILTER (NOT valid), 0)::DECIMAL(28, 2) AS quarantined_revenue,
    coalesce(sum(revenue) FILTER (valid AND NOT latest), 0)::DECIMAL(28, 2) AS superseded_revenue,
    coalesce(sum(revenue) FILTER (valid AND latest), 0)::DECIMAL(28, 2) AS current_revenue
FROM settled
GROUP BY source_file
