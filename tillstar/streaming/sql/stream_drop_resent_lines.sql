-- The valid rows, counted once however many files bring them on the same sheet row.
SELECT DISTINCT * EXCLUDE (source_file, received_at) FROM ${valid_rows}
