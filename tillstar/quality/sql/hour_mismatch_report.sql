-- Per file, the stated hours that do not agree with a valid time.
SELECT
    source_file,
    count(order_hour) AS checked_rows,
    count(order_hour) FILTER (number IS NULL) AS unusable_hours,
    count(order_hour) FILTER (number <> order_hour) AS wrong_hours,
    unusable_hours + wrong_hours AS repaired_rows
FROM ${parse_order_times}
JOIN ${cell_values} USING (source_file, source_row)
WHERE column_name = 'order_hour'
GROUP BY source_file
