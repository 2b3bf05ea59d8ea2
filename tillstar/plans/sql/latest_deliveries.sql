-- The valid rows of each order's latest delivery.
SELECT * FROM ${valid_rows} QUALIFY rank() OVER (PARTITION BY order_id ORDER BY received_at DESC, source_file DESC) = 1
