-- Each file's earliest broken rule, with the first five rows that break it.
WITH failures AS (
    SELECT
        source_file, rule_name, count(*) AS failed_rows,
        array_to_string(list(source_row ORDER BY source_row)[:5], ', ') AS sample_rows
    FROM ${broken_rules}
    GROUP BY source_file, rule_name, rule_order
    QUALIFY rule_order = min(rule_order) OVER (PARTITION BY source_file)
)
SELECT
    source_file, row_count, rule_name IS NULL AS passed, rule_name AS failed_rule,
    coalesce(failed_rows, 0) AS failed_rows, sample_rows
FROM (SELECT source_file, count(*) AS row_count FROM sheet_rows GROUP BY source_file)
LEFT JOIN failures USING (source_file)
