-- The valid rows as typed order lines.
SELECT * EXCLUDE (received_at) FROM ${valid_rows}
