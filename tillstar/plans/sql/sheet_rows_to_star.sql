-- The valid rows with the ids of dimensions built from them.
SELECT
    order_id, order_date, order_time, order_hour, store_id, product_id, quantity,
    unit_price, discount, revenue, cost, profit, payment_method, customer_type
FROM ${valid_rows}
JOIN ${build_dim_store} USING (store, city)
JOIN ${build_dim_product} USING (product, category, product_size)
