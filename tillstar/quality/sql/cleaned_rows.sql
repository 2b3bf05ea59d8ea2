-- Every row of the feed cleaned, with null for each invalid cell.
SELECT
    source_file, source_row, received_at, order_id, order_date, order_time, order_hour,
    store, city, category, product, product_size, quantity, unit_price, discount, revenue, cost, profit,
    payment_method, customer_type
FROM (SELECT source_file, source_row, received_at, order_id FROM sheet_rows)
JOIN ${parse_order_dates} USING (source_file, source_row)
JOIN ${parse_order_times} USING (source_file, source_row)
JOIN ${coerce_numbers} USING (source_file, source_row)
JOIN ${trim_text_fields} USING (source_file, source_row)
