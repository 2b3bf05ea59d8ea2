-- The business text fields trimmed, and how many are blank.
SELECT
    source_file, source_row, store, city, product, category, product_size, payment_method, customer_type,
    7 - list_count([store, city, product, category, product_size, payment_method, customer_type]) AS blank_fields
FROM ${trimmed_cells}
