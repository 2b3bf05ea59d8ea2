-- Orders by their number of rows.
WITH orders AS (
    SELECT
        count(*) AS line_count,
        count(DISTINCT source_file) AS files,
        count(DISTINCT store_name) AS stores,
        count(DISTINCT (
            order_date, order_time, order_hour, store, city, category, product, product_size, quantity,
            unit_price, discount, revenue, cost, profit, payment_method, customer_type
        )) AS distinct_rows
    FROM sheet_rows
    JOIN (SELECT source_file, source_row, store AS store_name FROM ${trimmed_cells}) USING (source_file, source_row)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT
    line_count,
    count(*) AS orders,
    count(*) FILTER (files > 1) AS in_several_files,
    count(*) FILTER (stores > 1) AS in_several_stores,
    count(*) FILTER (distinct_rows < line_count) AS with_repeats
FROM orders
GROUP BY line_count
