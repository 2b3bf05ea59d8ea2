-- Invalid rows per hour of arrival.
WITH faults AS (
    SELECT *, date_trunc('hour', received_at) AS arrival FROM ${broken_rules}
), arrivals AS (
    SELECT
        date_trunc('hour', received_at) AS arrival, count(DISTINCT source_file) AS files, count(*) AS row_count,
        count(invalid) AS invalid_rows
    FROM sheet_rows
    LEFT JOIN (SELECT DISTINCT source_file, source_row, true AS invalid FROM faults) USING (source_file, source_row)
    GROUP BY arrival
), worst AS (
    SELECT arrival, rule_name AS worst_rule
    FROM faults
    GROUP BY arrival, rule_name, rule_order
    QUALIFY row_number() OVER (PARTITION BY arrival ORDER BY count(*) DESC, rule_order) = 1
)
SELECT
    arrival::DATE AS received_date, hour(arrival) AS received_hour, files, row_count, invalid_rows,
    invalid_rows / row_count AS invalid_share, invalid_rows * 20 > row_count AS alert, worst_rule
FROM arrivals
LEFT JOIN worst USING (arrival)
