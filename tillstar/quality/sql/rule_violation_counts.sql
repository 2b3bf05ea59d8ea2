-- How many rows and files break each rule.
SELECT
    rule_name, rule_order,
    count(source_row) AS bad_rows,
    count(source_row) FILTER (cell_text IS NULL) AS empty_cells,
    count(source_row) FILTER (faults = 1) AS only_fault,
    count(DISTINCT source_file) AS bad_files,
    first(source_file ORDER BY source_file, source_row) AS first_file,
    first(source_row ORDER BY source_file, source_row) AS first_row
FROM ${row_rules}
LEFT JOIN ${quarantine_bad_rows} USING (rule_name)
GROUP BY rule_name, rule_order
