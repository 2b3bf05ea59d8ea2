-- The valid rows with the ids of the published dimensions.
SELECT
    source_file, source_row, order_id, store_id, product_id,
    store_id IS NOT NULL AND product_id IS NOT NULL AS mapped, revenue
FROM ${valid_rows}
LEFT JOIN dim_store USING (store, city)
LEFT JOIN dim_product USING (product, category, product_size)
