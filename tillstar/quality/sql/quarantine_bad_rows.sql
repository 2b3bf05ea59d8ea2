-- Every broken rule of every invalid row, with the cell as it was sent.
SELECT
    source_file, source_row, rule_name, sent AS cell_text,
    rule_order = min(rule_order) OVER same_row AS is_first,
    count(*) OVER same_row AS faults
FROM ${broken_rules}
JOIN (SELECT source_file, source_row, column_name AS rule_name, sent FROM ${cell_values})
    USING (source_file, source_row, rule_name)
WINDOW same_row AS (PARTITION BY source_file, source_row)
