-- One row per feed row and rule that it breaks.
SELECT source_file, source_row, received_at, rule_name, rule_order
FROM (
    UNPIVOT (
        SELECT source_file, source_row, received_at, COLUMNS(* EXCLUDE (source_file, source_row, received_at)) IS NULL
        FROM ${cleaned_rows}
    ) ON COLUMNS(* EXCLUDE (source_file, source_row, received_at)) INTO NAME rule_name VALUE broken
)
JOIN ${row_rules} USING (rule_name)
WHERE broken
