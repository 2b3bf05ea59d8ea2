-- Each row of the feed in the table where it belongs.
SELECT
    source_file, source_row, 'clean' AS destination, NULL::VARCHAR AS failed_rule,
    order_id, order_date, order_time, store, product, quantity, revenue
FROM ${valid_rows}
UNION ALL BY NAME
SELECT source_file, source_row, 'quarantine' AS destination, arg_min(rule_name, rule_order) AS failed_rule
FROM ${broken_rules}
GROUP BY source_file, source_row
